"""JSON encoding and decoding of sale messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sales_engine.schemas import SALE_COLUMNS, SALE_SCHEMA, TEXT_FIELDS, with_added_fields

_QUOTED_AMOUNT = r'"montant"\s*:\s*"'
# Bare tokens that are no JSON numbers, which the variant parser refuses.
_BARE_TOKEN = r":\s*-?(NaN|Infinity)"


def with_parsed(rows: DataFrame, text: str, schema: T.StructType | T.MapType, name: str) -> DataFrame:
    """``rows`` with ``name``: the column ``text`` parsed as one complete JSON object with ``schema``,
    or null for any other text.

    The text is read as the first element of an array that ends with a hash of the text. Only
    when the text is complete and nothing else stands beside it does the array have two elements,
    the second with that hash. The parse runs once however often its fields are used: it has a
    projection of its own, and the explode keeps later filters above it.
    """
    end = F.xxhash64(text)
    whole = F.concat(F.lit("["), F.col(text), F.lit(',{"_end":'), end, F.lit("}]"))
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField("_end", T.LongType())])
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    parsed = rows.withColumn(name, F.from_json(whole, T.ArrayType(schema), options))
    first, last = F.get(name, F.lit(0)), F.get(name, F.lit(1))
    complete = (F.size(name) == 2) & (last["_end"].cast("string") == end.cast("string"))
    others = [F.col(c) for c in rows.columns if c != name]
    return parsed.select(*others, F.explode_outer(F.array(F.when(complete, first))).alias(name))


def with_sale(rows: DataFrame, text: str, added: Iterable[str] = ()) -> DataFrame:
    """``rows`` with the 11 sale fields, and the ``added`` text fields, read from the JSON in the column
    ``text``, which is dropped.

    A field is null when absent, JSON null or of the wrong kind (a quoted number, a fraction or
    out-of-range number for an INT, a quoted amount, a boolean, list or object for a text); NaN
    stays NaN; a number in a text field becomes its text; keys are case-sensitive and unknown keys
    are ignored. Text that is not one complete JSON object gives nulls.
    """
    sale, schema, texts = F.col("_sale"), with_added_fields(SALE_SCHEMA, added), [*TEXT_FIELDS, *added]
    # The parser gives booleans, lists and objects as text too. Only texts that look like one are looked up.
    unusual = F.concat_ws("\n", *(sale[name] for name in texts)).rlike(r"(?m)^(true$|false$|\{|\[)")
    values = F.try_parse_json(F.regexp_replace(text, _BARE_TOKEN, ":0"))
    parsed = with_parsed(rows, text, schema, "_sale").withColumn("_values", F.when(unusual, values))
    fields = {name: sale[name] for name in schema.names}
    # It takes "NaN" and "Infinity" in quotes for numbers.
    amount = fields["montant"]
    finite = ~F.isnan(amount) & (F.abs(amount) < float("inf"))
    fields["montant"] = F.when(finite | ~F.col(text).rlike(_QUOTED_AMOUNT), amount)
    for name in texts:
        kind = F.schema_of_variant(F.try_variant_get("_values", f"$.{name}", "variant"))
        no_text = F.when(F.col("_values").isNotNull(), kind.rlike("^(BOOLEAN|OBJECT|ARRAY)"))
        fields[name] = F.when(no_text, None).otherwise(fields[name])
    others = [F.col(c) for c in rows.columns if c != text]
    return parsed.select(*(column.alias(name) for name, column in fields.items()), *others)


def encode_sale(columns: list[str] = SALE_COLUMNS) -> Column:
    """One JSON object per row with exactly the given keys; nulls are written as null.

    An amount that is not finite is written as the bare token that is read as a number again.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, r'(?<!\\)"montant":"(NaN|-?Infinity)"', '"montant":$1')
