"""JSON decoding that checks types instead of converting them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: For each type of member: the JSON values that count, by the names Spark gives their types.
ACCEPTED = {"string": "^STRING$", "double": "^(BIGINT|DECIMAL.*|DOUBLE)$", "bigint": "^BIGINT$", "boolean": "^BOOLEAN$"}


def typed_members(data: Column | str, members: Mapping[str, str]) -> Column:
    """The named members of a JSON object in UTF-8 bytes, as a struct; null unless all have their types.

    ``members`` maps names, in their exact case, to ``string``, ``double`` (any number), ``bigint``
    (a signed 64-bit integer written without fraction or exponent) or ``boolean``. Nothing is converted: the
    string "5" is no number and 5.0 no integer. Other members are ignored. Bytes that aren't valid UTF-8
    or not one JSON object as a whole give null. Of repeated names, one counts.
    """
    raw = (F.col(data) if isinstance(data, str) else data).cast("string")
    text = F.when(F.is_valid_utf8(raw), raw)
    # Spark's parser stops after the first value, whatever follows. So the text becomes the first item of a
    # list whose second item holds its length: anything before or after the object shows there.
    fields = ", ".join(f"`{name}` variant" for name in members)
    listed = F.concat(F.lit("["), text, F.lit(',{"/length":'), F.octet_length(text).cast("string"), F.lit("}]"))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(listed, f"array<struct<{fields}, `/length` variant>>", options)

    def checked(items: Column) -> Column:
        found, end = F.get(items, F.lit(0)), F.get(items, F.lit(1))
        whole = (F.size(items) == 2) & F.try_variant_get(end["/length"], "$", "int").eqNullSafe(F.octet_length(text))
        for name, kind in members.items():
            whole = whole & F.coalesce(F.schema_of_variant(found[name]).rlike(ACCEPTED[kind]), F.lit(False))
        return F.when(whole, F.struct(*[F.try_variant_get(found[name], "$", kind).alias(name) for name, kind in members.items()]))

    return F.get(F.transform(F.array(parsed), checked), F.lit(0))  # so the text is parsed once, however often it is looked at
