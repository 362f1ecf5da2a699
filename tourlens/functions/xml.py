"""XML documents held in a string column.

The built-in parser reads the first element it finds and ignores what follows, and it
drops text that is only white space. Documents are therefore parsed inside an
element of their own, which shows everything beside the root, and a mark keeps white
space that is data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "false"}
# A private-use character that stands before white space which is an element's whole text.
MARK = "\ue000"


# What may stand before the root element, up to the end of a DOCTYPE.
PROLOG = r"(?s)^((?:\s++|<!--.*?-->|<\?.*?\?>)*+)<!DOCTYPE(?:[^\[>\"']|\"[^\"]*\"|'[^']*')*+(?:\[.*?\]\s*+)?>"


# A comment, a processing instruction or a CDATA section, whichever comes first.
SECTIONS = r"(?s)(<!--.*?-->|<\?.*?\?>)|(<!\[CDATA\[.*?\]\]>)"


def body(xml: Column) -> Column:
    """The document without its XML declaration and DOCTYPE.

    Entities that a DOCTYPE declares are not read: a document that uses one is not
    well-formed here, so none can expand into a huge text.
    """
    return F.regexp_replace(F.regexp_replace(xml, r"^<\?xml\s[^>]*\?>", ""), PROLOG, "$1")


def _read(xml: Column, root: str, schema: str) -> tuple[Column, Column]:
    """The root element as a value of ``schema``, and whether the document is well-formed."""
    whole = F.from_xml(F.concat(F.lit("<document>"), xml, F.lit("</document>")),
                       f"{root} ARRAY<{schema}>, _VALUE STRING, xs_any ARRAY<STRING>, {CORRUPT} STRING", OPTIONS)
    alone = (whole[CORRUPT].isNull() & (F.size(whole[root]) == 1) & whole["xs_any"].isNull()
             & (F.trim(F.coalesce(F.regexp_replace(whole["_VALUE"], r"\s", ""), F.lit(""))) == ""))
    return whole[root][0], alone


def well_formed(xml: Column, root: str) -> Column:
    """Whether the document is one ``root`` element with nothing but white space, comments,
    an XML declaration and a DOCTYPE around it; false for NULL."""
    return F.coalesce(_read(body(xml), root, "STRING")[1], F.lit(False))


def parse(xml: Column, root: str, schema: str, text_elements: Iterable[str] = ()) -> Column:
    """The root element as a value of ``schema``, or NULL when the document is not ``well_formed``.

    Attributes are fields prefixed with ``_``; an element's own text is ``_VALUE``. Read texts
    with ``text``: in ``text_elements`` white space is kept even where there is nothing else.
    """
    inner = body(xml)
    names = "|".join(text_elements)
    if names:
        inner = F.regexp_replace(inner, rf"(<(?:{names})(?:\s[^<>]*)?(?<!/)>)(\s+)(</)", f"$1{MARK}$2$3")
    value, alone = _read(inner, root, schema)
    return F.when(alone, value)


def xml_text(xml: Column, name: str, root: str) -> Column:
    """The text in all ``name`` elements at any depth, in document order and without markup.

    Text in an element that lies in another of the same name counts once. NULL when the
    document is not ``well_formed``.
    """
    # XPath gives only the first part of a text that a CDATA section interrupts; empty comments part them.
    parted = F.regexp_replace(body(xml), SECTIONS, "$1<!---->$2<!---->")
    return F.when(well_formed(xml, root), F.array_join(F.xpath(parted, F.lit(f"//{name}//text()")), ""))


def last_text(xml: Column, path: str, root: str) -> Column:
    """The text of the last element that the XPath ``path`` finds, '' when it finds none.

    NULL when the document is not ``well_formed``.
    """
    return F.when(well_formed(xml, root), F.xpath_string(body(xml), F.lit(f"({path})[last()]")))


def text(value: Column) -> Column:
    """A parsed text without the mark of ``parse``."""
    return F.replace(value, F.lit(MARK), F.lit(""))


def entries_to_map(entries: Column, key: str, value: str) -> Column:
    """Map from an array of structs; a key that repeats keeps its last value, and
    entries without a key are skipped. An empty value is ''."""
    pairs = F.filter(
        F.transform(entries, lambda x: F.struct(x[key].alias("key"), F.coalesce(text(x[value]), F.lit("")).alias("value"))),
        lambda x: x["key"].isNotNull())
    last = F.filter(pairs, lambda x, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs) + 1),
                                                   lambda y: y["key"] == x["key"]))
    return F.map_from_entries(last)
