"""RDF vocabulary for the catalogue graph, and extraction of pack attributes from its triples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, when

from pharmaloom.operators.triples import Property, select_property_statements

NAMESPACE = "http://vocab.example/ns#"

NAME = Property("name", f"{NAMESPACE}label")
HOLDER = Property("holder", f"{NAMESPACE}titulaire")
MARKET_CLASS = Property("market_class", f"{NAMESPACE}ephMRA")
UNIT = Property("ucd13", f"{NAMESPACE}notation", as_id=True)
MEMBER = Property("member_id", f"{NAMESPACE}composedBy", as_id=True)
PARENT_CLASS = Property("parent_class", f"{NAMESPACE}subClassOf")

PACK_PROPERTIES = (NAME, HOLDER, MARKET_CLASS, UNIT)
BUNDLE_PROPERTIES = (NAME, HOLDER, MEMBER)

PREFERRED_LANGUAGE = "fr"


def build_pack_attributes(triples: DataFrame) -> DataFrame:
    """Return one row per ``cip13`` with ``n_units`` and the minimum value of each property.

    French names take precedence over other names.
    """

    def get_values(prop: Property) -> Column:
        return when(col("property_name") == prop.name, col("obj"))

    preferred_name = when(col("lang") == PREFERRED_LANGUAGE, get_values(NAME))
    return (
        select_property_statements(triples, PACK_PROPERTIES, "cip13")
        .filter(col("cip13").isNotNull())
        .groupBy("cip13")
        .agg(
            coalesce(F.min(preferred_name), F.min(get_values(NAME))).alias("name"),
            F.min(get_values(HOLDER)).alias("holder"),
            F.min(get_values(MARKET_CLASS)).alias("market_class"),
            F.min("obj_id").alias("ucd13"),
            count_distinct("obj_id").alias("n_units"),
        )
    )
