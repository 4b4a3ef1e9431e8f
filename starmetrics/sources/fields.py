"""The fields that listing items really have, run by run, to notice a changed service early.

Bodies are read as variants, so fields that the library doesn't know are seen too.  Most items look
alike: they are counted by their shape, the names and types of all their fields, in the tasks that
read the bodies.  One example of each shape is then taken apart, object by object.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.session import scratch_path

def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = F.create_map(*(F.lit(part) for pair in (
        ("OBJECT", "object"), ("ARRAY", "array"), ("BOOLEAN", "boolean"), ("STRING", "string"), ("VOID", "null")) for part in pair))
    return F.coalesce(named[kind], F.lit("number"))


def _opened(rows: DataFrame) -> DataFrame:
    """A row for each member of every array or object in the column ``value``, with its ``key`` in an object."""
    members = rows.sparkSession.tvf.variant_explode(F.col("whole").outer()).select("key", "value")
    return rows.withColumnRenamed("value", "whole").lateralJoin(members).drop("whole")


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "item-shapes")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def item_shapes(pages: DataFrame) -> DataFrame:
    """(run_id, n, value): how many items of a run have the same fields and types, with one of them."""
    bodies = pages.where((F.col("status") == 200) & (F.json_array_length("body") > 0))
    items = _opened(bodies.select("run_id", F.parse_json("body").alias("value")))
    return items.groupBy("run_id", F.schema_of_variant("value").alias("shape")).agg(
        F.count("*").alias("n"), F.first("value").alias("value")).drop("shape")


def item_fields(shapes: DataFrame) -> DataFrame:
    """(run_id, field, items, nulls, types): the items with each field, those where it is null, and its other types.

    A field within an object is named by its path, with dots.  Arrays are not entered.
    """
    level, found = shapes.withColumn("path", F.lit("")), []
    while not (objects := level.where(_json_type(F.col("value")) == "object")).isEmpty():
        members = _opened(objects).withColumn("field", F.concat("path", "key"))
        level = _stored(members.select("run_id", "n", "value", "field", F.concat("field", F.lit(".")).alias("path")))
        found.append(level.select("run_id", "field", "n", _json_type(F.col("value")).alias("type")))
    if not found:
        return shapes.sparkSession.createDataFrame([], "run_id bigint, field string, items bigint, nulls bigint, types string")
    known = F.when(F.col("type") != "null", F.col("type"))
    return reduce(DataFrame.unionByName, found).groupBy("run_id", "field").agg(
        F.sum("n").alias("items"), F.sum(F.when(known.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.nullif(F.array_join(F.array_sort(F.collect_set(known)), ", "), F.lit("")).alias("types"))


def listing_field_changes(pages: DataFrame) -> DataFrame:
    """The fields of each run's items, and how they changed since the run before.

    A field 'appeared', 'vanished', was 'retyped' or is the 'same'; in the first run the change is
    null.  Runs without items are passed over.
    """
    shapes = _stored(item_shapes(pages))
    order = Window.partitionBy(F.lit(0)).orderBy("run_id")  # one row per run
    runs = shapes.select("run_id").distinct().select(
        "run_id", F.lead("run_id").over(order).alias("next_run"), (F.row_number().over(order) == 1).alias("is_first"))
    fields = item_fields(shapes)
    before = fields.join(runs, "run_id").where("next_run IS NOT NULL").select(
        F.col("next_run").alias("run_id"), "field", F.struct("types").alias("before"))
    both = fields.withColumn("now", F.lit(True)).join(before, ["run_id", "field"], "full_outer").join(runs, "run_id")
    change = (
        F.when(F.col("is_first"), None)
        .when(F.col("before").isNull(), "appeared")
        .when(F.col("now").isNull(), "vanished")
        .when(F.col("types") != F.col("before.types"), "retyped")
        .otherwise("same")
    )
    none = F.lit(0).cast("bigint")
    return both.select("run_id", "field", F.coalesce("items", none).alias("items"), F.coalesce("nulls", none).alias("nulls"), "types",
                       change.alias("change"))


# DuckDB SQL stating the same result.
LISTING_FIELD_CHANGES_SQL = """
with i as (
    select run_id, unnest(json_extract(body, '$[*]')) as item from star_pages
    where status = 200 and json_valid(body) and json_type(body) = 'ARRAY'
),
f as (
    select run_id, replace(substr(t.fullkey, 3), '"', '') as field,
           case t.type when 'NULL' then null when 'VARCHAR' then 'string' when 'OBJECT' then 'object' when 'ARRAY' then 'array'
                       when 'BOOLEAN' then 'boolean' else 'number' end as type
    from i, json_tree(i.item) t where t.key is not null and t.fullkey not like '%[%'
),
r as (select run_id, lag(run_id) over (order by run_id) as prev from (select distinct run_id from i)),
n as (
    select run_id, field, count(*) as items, count(*) - count(type) as nulls, string_agg(distinct type, ', ' order by type) as types
    from f group by all
)
select r.run_id, k.field, coalesce(n.items, 0)::bigint as items, coalesce(n.nulls, 0)::bigint as nulls, n.types,
       case when r.prev is null then null when b.field is null then 'appeared' when n.field is null then 'vanished'
            when n.types <> b.types then 'retyped' else 'same' end as change
from r join (select distinct field from n) k on true
left join n on n.run_id = r.run_id and n.field = k.field left join n b on b.run_id = r.prev and b.field = k.field
where n.field is not null or b.field is not null
"""
