"""Reading fields out of place documents (JSON text) with the variant type.

A document is parsed once into a ``variant`` and every field is then pulled
out by path. Paths are case-sensitive. A missing path gives NULL; by default
a value that does not cast to the wanted type also gives NULL, so one odd
document never fails a whole load (``strict=True`` raises instead).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staged column -> (JSON path in the place document, Spark type).
PLACE_FIELDS: dict[str, tuple[str, str]] = {
    "place_id": ("$.id", "string"),
    "name": ("$.displayName.text", "string"),
    "address": ("$.formattedAddress", "string"),
    "phone": ("$.internationalPhoneNumber", "string"),
    "website": ("$.websiteUri", "string"),
    "google_maps_url": ("$.googleMapsUri", "string"),
    "rating": ("$.rating", "double"),
    "review_count": ("$.userRatingCount", "bigint"),
    "business_status": ("$.businessStatus", "string"),
    "latitude": ("$.location.latitude", "double"),
    "longitude": ("$.location.longitude", "double"),
    "business_type": ("$._business_type", "string"),
    "search_lat": ("$._search_lat", "double"),
    "search_lng": ("$._search_lng", "double"),
    "cell_id": ("$._h3_index", "string"),
}


def parse_document(text: Column | str) -> Column:
    """Parse JSON text into a variant; invalid JSON gives NULL."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def doc_field(doc: Column, name: str, strict: bool = False) -> Column:
    """One named field of a parsed place document."""
    path, dtype = PLACE_FIELDS[name]
    getter = F.variant_get if strict else F.try_variant_get
    return getter(doc, path, dtype)


def json_array(text: Column | str) -> Column:
    """The elements of a JSON array as ``array<variant>``.

    NULL when the text is not exactly one JSON array: a truncated body, an
    object, a scalar, the empty string, or an array with more text after it.
    The parser ignores what follows a complete value, so the text is parsed
    inside an array of its own that must end right after it.
    """
    column = F.col(text) if isinstance(text, str) else text
    framed = parse_document(F.concat(F.lit("["), column, F.lit(',"#end"]')))

    def elements(doc: Column) -> Column:
        alone = (F.try_variant_get(doc, "$[1]", "string") == "#end") \
            & F.try_variant_get(doc, "$[2]", "string").isNull()
        return F.when(alone, F.try_variant_get(doc, "$[0]", "array<variant>"))

    # The lambda makes Spark parse each text once.
    return F.get(F.transform(F.array(framed), elements), F.lit(0))
