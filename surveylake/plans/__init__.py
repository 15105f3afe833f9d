"""End-to-end jobs that store tables: bronze/silver harmonisation, gold marts, the SQL catalog."""
