"""Header parsing and the matching key of a question label.

A wave's export header follows one of two conventions (its *dialect*):

* ``tuple`` -- ``('P1_b ', 'Gender')``: the question code and the label inside a
  Python-style tuple of two single-quoted strings;
* ``prefixed`` -- ``1.b_gender``: the code, the first underscore, then the label.

Columns of different waves ask the same question when the *keys* of their labels
are equal.  The key is the label in lower case, in Unicode NFKD form, with every
non-ASCII character deleted and every other run of characters outside ``a-z0-9``
turned into one space.  Deletion happens before the replacement, so ``a-b`` gives
``a b`` but ``a–b`` (en dash) gives ``ab``.  Nothing is fuzzy: keys match exactly.

All functions here return Columns evaluated inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole tuple header: code in single quotes (no apostrophe inside), a comma,
# optional white space, then the label in single quotes (newlines allowed).
TUPLE_HEADER_PATTERN = r"(?sdU)^\('([^']*)',\s*'(.*)'\)$"
# Leading or trailing Unicode white space, tabs included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Any character outside 7-bit ASCII.
_NON_ASCII = r"[^\x00-\x7F]"
# A run of characters that are not lower-case ASCII letters or digits.
_NON_KEY_RUN = r"[^a-z0-9]+"

TUPLE = "tuple"
PREFIXED = "prefixed"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_tuple_header(header: Column) -> Column:
    """``struct<code, label>`` of a tuple header; both are the whole header when it does not match."""
    matches = header.rlike(TUPLE_HEADER_PATTERN)
    return F.when(
        matches,
        F.struct(strip_space(F.regexp_extract(header, TUPLE_HEADER_PATTERN, 1)).alias("code"),
                 strip_space(F.regexp_extract(header, TUPLE_HEADER_PATTERN, 2)).alias("label")),
    ).otherwise(F.struct(header.alias("code"), header.alias("label")))


def parse_prefixed_header(header: Column) -> Column:
    """``struct<code, label>`` split at the first underscore, nothing stripped."""
    cut = F.instr(header, "_")
    return F.when(
        cut > 0,
        F.struct(F.substring_index(header, "_", 1).alias("code"),
                 header.substr(cut + 1, F.length(header)).alias("label")),
    ).otherwise(F.struct(header.alias("code"), header.alias("label")))


def parse_header(header: Column, dialect: Column) -> Column:
    """Parse a header by its wave's dialect; any other dialect keeps the whole header."""
    return (F.when(dialect == F.lit(TUPLE), parse_tuple_header(header))
            .when(dialect == F.lit(PREFIXED), parse_prefixed_header(header))
            .otherwise(F.struct(header.alias("code"), header.alias("label"))))


def header_parsed(header: Column, dialect: Column) -> Column:
    """True when the header follows its wave's dialect (no fallback to the whole header)."""
    return (F.when(dialect == F.lit(TUPLE), header.rlike(TUPLE_HEADER_PATTERN))
            .when(dialect == F.lit(PREFIXED), F.instr(header, "_") > 0)
            .otherwise(F.lit(False)))


def nfkd(c: Column) -> Column:
    """Unicode NFKD (compatibility decomposition) through the ICU library bundled with Spark.

    Spark has no built-in normaliser; ``reflect`` calls the static ICU method in
    the JVM.  It fails on NULL, hence the guard.  Spark marks ``reflect`` as
    non-deterministic, so callers compute keys in a projection of their own before
    grouping or joining on them.
    """
    return F.when(
        c.isNotNull(),
        F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"),
                        c, F.lit(True)),
    )


def normalize_label(label: Column) -> Column:
    """The matching key of a label (see the module docstring); NULL stays NULL."""
    decomposed = nfkd(strip_space(F.lower(label)))
    ascii_only = F.regexp_replace(decomposed, _NON_ASCII, "")
    return F.trim(F.regexp_replace(ascii_only, _NON_KEY_RUN, " "))
