"""Reading keys out of request bodies and result elements.

Two readings exist. The legacy pattern reading takes the first ``key``, one or
more non-word characters and digits, and drops the key plus exactly two
characters; a blank or a quote after the colon therefore stays in the value.
The JSON reading parses the body once and returns numbers and strings alike as
text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglens import config
from listinglens.sources import schemas


def regex_id(request: Column, key: str) -> Column:
    """Legacy pattern value of ``key``: the match minus the key and two characters, or null."""
    match = F.regexp_substr(request, F.lit(key + r"\W+[0-9]+"))
    return F.substring(match, len(key) + 3, 1 << 30)


def regex_page(request: Column) -> Column:
    """Legacy page: from the first ``{`` after ``page`` to the body's last ``}``."""
    match = F.regexp_substr(request, F.lit(r"page\W+\{.+\}"))
    return F.regexp_substr(match, F.lit(r"(?s)\{.*"))


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object, false when not, null for null."""
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        # The parser stops after the first value, so text after it only shows in a list.
        F.json_object_keys(text).isNotNull()
        & F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
        & F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    )


def parse_request(request: Column, fields: tuple[str, ...] | None = None) -> Column:
    """The body's keys as a struct of text; all null unless the body is a JSON object.

    ``fields`` limits the parse to some keys (the page object, kept as JSON
    text, is the costly one).
    """
    schema = schemas.REQUEST_BODY
    if fields is not None:
        schema = StructType([f for f in schema.fields if f.name in fields])
    parsed = F.from_json(request, schema)
    return F.when(is_json_object(request), parsed)


def page_from(page_json: Column) -> Column:
    """``page.from`` as an integer; null when absent or not an integer."""
    raw = F.from_json(page_json, schemas.PAGE).getField("from")
    return F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("int"))


def parse_element(element: Column) -> Column:
    """A result element's fields as a struct of text (null fields for bare ids and nulls)."""
    return F.from_json(element, schemas.RESULT_ELEMENT)


def element_shop_id(element: Column) -> Column:
    """JSON ``shopNumber`` as text, or the element itself when it is only digits."""
    return F.when(element.rlike(r"^[0-9]+$"), element).otherwise(json_shop_number(element))


def json_shop_number(element: Column) -> Column:
    """JSON ``shopNumber`` as text only (bare ids give null)."""
    return F.from_json(element, schemas.ELEMENT_ID).getField("shopNumber")


def parse_element_id_and_ad(element: Column) -> Column:
    """Only the shop id and ad kind of an element."""
    return F.from_json(element, schemas.ELEMENT_ID_AND_AD)


def is_legacy_element(element: Column) -> Column:
    return element.rlike(r"^[0-9]+$")


BODY_KEYS = {
    "small": config.SMALL_REGION_KEY,
    "category": config.CATEGORY_KEY,
    "franchise": config.FRANCHISE_KEY,
}
