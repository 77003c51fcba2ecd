"""XML decoding with Spark's built-in ``from_xml``.

Documents carry namespace prefixes; element names are matched without them. Texts
keep their surrounding whitespace. Each document is wrapped in a private root that
starts with an empty probe element: ``from_xml`` returns an all-null struct for a
document that does not parse, so a null probe marks a malformed document, while a
well-formed document of the wrong shape still yields the probe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
}

_WRAPPER = "entityflow-document"
_PROBE = "wellformed"
#: Where Spark collects elements without a column of their own, and text between elements.
_OTHERS, _TEXT = "xs_any", "_VALUE"


def parse_xml(xml: Column, root: str, root_schema: StructType) -> Column:
    """Parse ``xml``; :func:`document` and :func:`well_formed` read the result.

    A leading XML declaration and document type are dropped so the document can be nested in the wrapper.
    """
    body = F.regexp_replace(xml, r"^\s*<\?xml[^>]*\?>", "")
    body = F.regexp_replace(body, r"^\s*<!DOCTYPE[^>\[]*>", "")
    wrapped = F.concat(F.lit(f"<{_WRAPPER}><{_PROBE}/>"), body, F.lit(f"</{_WRAPPER}>"))
    others = [StructField(_OTHERS, ArrayType(StringType())), StructField(_TEXT, StringType())]
    schema = StructType([StructField(_PROBE, StringType()), StructField(root, ArrayType(root_schema)), *others])
    return F.from_xml(wrapped, schema, XML_OPTIONS)


def document(parsed: Column, root: str) -> Column:
    """The parsed root element; null if the document has another one."""
    return F.get(parsed.getField(root), F.lit(0))


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated exactly once per row.

    The value is produced by a one-element generator. Filters on columns derived from
    it cannot be pushed beneath a generator, so the optimizer never copies the parse
    into a pushed-down predicate (which would parse every document twice).
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def well_formed(parsed: Column, root: str) -> Column:
    """True when the parsed text was a well-formed document: one root element, whatever its name, and no text beside it."""
    roots = F.coalesce(F.array_size(parsed.getField(root)), F.lit(0)) + F.coalesce(F.array_size(parsed.getField(_OTHERS)), F.lit(0))
    beside = F.coalesce(parsed.getField(_TEXT), F.lit("")).rlike(r"\S")
    return F.coalesce(parsed.getField(_PROBE).isNotNull() & (roots == 1) & ~beside, F.lit(False))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace (not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def xml_bool(c: Column) -> Column:
    """An ``xsd:boolean`` text as a boolean; null when absent or not a boolean."""
    t = F.lower(strip_ws(c))
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def is_nil(c: Column) -> Column:
    """True when an ``i:nil`` attribute value says the element is nil."""
    return F.coalesce(xml_bool(c), F.lit(False))
