"""Schemas of the sales data contract.

Column names stay French because they are the wire and table contract:
vente = sale, client = customer, produit = product, nom = name, quantite =
quantity, montant = amount (euros), prix = unit price, pays = country,
jour = day, depense = spend, nb_achats = purchase count, panier_moyen =
average basket, est_client_fidele = loyal customer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

# The 11 fields of a sale message, in wire order, with the types the reader fixes.
SALE_FIELDS: list[tuple[str, T.DataType]] = [
    ("vente_id", T.IntegerType()),
    ("client_id", T.IntegerType()),
    ("produit_id", T.IntegerType()),
    ("timestamp", T.StringType()),
    ("quantite", T.IntegerType()),
    ("montant", T.DoubleType()),
    ("client_nom", T.StringType()),
    ("produit_nom", T.StringType()),
    ("categorie", T.StringType()),
    ("pays", T.StringType()),
    ("segment", T.StringType()),
]
SALE_COLUMNS = [name for name, _ in SALE_FIELDS]
INT_FIELDS = [n for n, t in SALE_FIELDS if isinstance(t, T.IntegerType)]
TEXT_FIELDS = [n for n, t in SALE_FIELDS if isinstance(t, T.StringType)]

SALE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALE_FIELDS])

BRONZE_SCHEMA = T.StructType(
    SALE_SCHEMA.fields
    + [
        T.StructField("date_ingestion", T.TimestampType(), True),
        T.StructField("jour", T.StringType(), True),
    ]
)
BRONZE_COLUMNS = BRONZE_SCHEMA.names


def with_added_fields(schema: T.StructType, added: Iterable[str]) -> T.StructType:
    """``schema`` with further text fields at its end, which producers began to send later."""
    return T.StructType([*schema.fields, *(T.StructField(name, T.StringType()) for name in added)])


# Silver grain: one row per customer and day, and per variant of name, country, segment.
SILVER_KEYS = ["client_id", "client_nom", "pays", "segment", "jour"]
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.IntegerType(), True),
        T.StructField("client_nom", T.StringType(), True),
        T.StructField("pays", T.StringType(), True),
        T.StructField("segment", T.StringType(), True),
        T.StructField("jour", T.StringType(), True),
        T.StructField("total_quantite", T.LongType(), True),
        T.StructField("total_depense", T.DoubleType(), True),
        T.StructField("nb_achats", T.LongType(), False),
        T.StructField("panier_moyen", T.DoubleType(), True),
        T.StructField("est_client_fidele", T.BooleanType(), False),
    ]
)
SILVER_COLUMNS = SILVER_SCHEMA.names

# A topic record as a streaming source delivers it (the Kafka source layout).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Order lines before enrichment, and the two dimensions.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("vente_id", T.LongType(), True),
        T.StructField("client_id", T.LongType(), True),
        T.StructField("produit_id", T.LongType(), True),
        T.StructField("sold_at", T.TimestampNTZType(), True),
        T.StructField("quantite", T.IntegerType(), True),
    ]
)
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("nom", T.StringType(), True),
        T.StructField("categorie", T.StringType(), True),
        T.StructField("prix", T.DoubleType(), True),
    ]
)
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("nom", T.StringType(), True),
        T.StructField("ville", T.StringType(), True),
        T.StructField("pays", T.StringType(), True),
        T.StructField("segment", T.StringType(), True),
    ]
)

# Sale events built from order lines keep the 64-bit ids of the lines.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("vente_id", T.LongType(), True),
        T.StructField("client_id", T.LongType(), True),
        T.StructField("produit_id", T.LongType(), True),
    ]
    + [f for f in SALE_SCHEMA.fields if f.name not in ("vente_id", "client_id", "produit_id")]
)
