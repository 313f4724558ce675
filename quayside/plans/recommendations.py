"""Products for customers who haven't ordered them yet, learned from the product counters.

Matrix factorisation for implicit feedback gives every customer and product a
short vector, so that products often ordered by similar customers score high.

A score is at most the product of both vectors' lengths, and most products have
short vectors. So customers are compared with the products of the longest
vectors first, and then only with blocks of others that could still hold one as
good as those found. The result is that of scoring every product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.plans import marts
from quayside.session import fresh_area, shared_root

NUMBER_BUCKETS = 1024
BLOCK_PRODUCTS = 4096   # products that are compared with a customer at once
PART_CUSTOMERS = 4096   # customers that a task compares with a block of products
SLICE = 256             # customers whose scores are in memory together


def numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Each different ``key`` with a number ``name`` of its own, counted from 0 without gaps.

    Keys are numbered inside hash buckets, behind the keys of the buckets
    before, so no task sees more than one bucket's keys.
    """
    keys = rows.select(key).distinct().withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(NUMBER_BUCKETS)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # over one row per bucket
    starts = keys.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(key)) - 1
    return keys.withColumn("place", place).join(starts, "bucket").select(key, (F.col("start") + F.col("place")).cast("int").alias(name))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _best_of_block(count: int):
    """The ``count`` best products of a block for each customer of a part, without those they ordered."""
    def of_group(customers: pa.Table, products: pa.Table) -> pa.Table:
        products = products.sort_by("item").combine_chunks()
        items = products["item"].to_numpy()
        found = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0))]
        for batch in customers.to_batches(max_chunksize=SLICE) if len(items) else []:
            weights, tastes, ordered = _matrix(products["features"].chunk(0)), _matrix(batch["features"]), batch["ordered"]
            rough = tastes @ weights.T
            buyer, bought = np.repeat(np.arange(len(batch)), ordered.value_lengths().to_numpy()), ordered.flatten().to_numpy()
            place = np.minimum(np.searchsorted(items, bought), len(items) - 1)
            here = items[place] == bought
            rough[buyer[here], place[here]] = -np.inf

            # Rough scores choose the candidates, with room for their rounding; equal vectors then get equal scores.
            least = batch["least"].to_numpy()
            if len(items) > count:
                least = np.maximum(least, np.partition(rough, -count, axis=1)[:, -count])
            room = tastes.shape[1] * 2.0 ** -22 * np.linalg.norm(tastes, axis=1) * np.linalg.norm(weights, axis=1).max()
            row, column = np.nonzero(rough >= np.maximum(least - room, np.finfo(np.float32).min).astype(np.float32)[:, None])
            score = (tastes[row].astype(np.float64) * weights[column]).sum(1)
            order = np.lexsort((items[column], -score, row))
            row, column, score = row[order], column[order], score[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < count
            found.append((batch["user"].to_numpy()[row[first]], items[column[first]], score[first]))
        return pa.table(dict(zip(("user", "item", "score"), map(np.concatenate, zip(*found)))))
    return of_group


def _compared(asking: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """The best products for each row of ``asking``, a customer and a ``block`` of products: ``user, item, score``.

    The customers of a block are dealt to parts of a bounded size, each with a copy of the block.
    """
    parts = F.broadcast(asking.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / PART_CUSTOMERS).alias("parts")))
    dealt = asking.join(parts, "block").select("block", F.pmod(F.xxhash64("user"), "parts").alias("part"), "user", "features", "ordered", "least")
    copies = products.join(parts, "block").select("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "item", "features")
    return (dealt.groupBy("block", "part").cogroup(copies.groupBy("block", "part"))
            .applyInArrow(_best_of_block(count), "user int, item int, score double"))


def best_new_products(customers: DataFrame, products: DataFrame, count: int, area: str) -> DataFrame:
    """The ``count`` products of the highest inner product with each customer that they have not ordered: ``user, rank, item, score``.

    Reads ``user, features, ordered`` (an array of items) and ``item, features``;
    ties go to the smaller item. Intermediate tables are written to ``area``.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    customers.withColumn("length", length).write.parquet(f"{area}/customers")
    read = customers.sparkSession.read
    customers, products = read.parquet(f"{area}/customers"), products.withColumn("length", length)

    # Blocks hold products of falling length. A length that fills several blocks is dealt to them by the items.
    blocks = max(1, -(-products.count() // BLOCK_PRODUCTS))
    shares = [1 - k / blocks for k in range(1, blocks)]
    bounds = products.agg(F.percentile_approx("length", shares, 10 * blocks)).first()[0] if shares else []
    limits = F.lit(bounds).cast("array<double>")
    above, upto = F.size(F.filter(limits, lambda b: b > F.col("length"))), F.size(F.filter(limits, lambda b: b >= F.col("length")))
    products.withColumn("block", above + F.pmod(F.xxhash64("item"), upto - above + 1)).write.parquet(f"{area}/blocks")
    products = read.parquet(f"{area}/blocks")

    nothing = F.lit(float("-inf"))
    _compared(customers.withColumn("block", F.lit(0).cast("long")).withColumn("least", nothing), products, count).write.parquet(f"{area}/longest")
    longest = read.parquet(f"{area}/longest")
    least = longest.groupBy("user").agg(F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(count - 1)).alias("least"))
    reach = read.parquet(f"{area}/blocks").where("block > 0").groupBy("block").agg((F.max("length") * (1 + 1e-9)).alias("reach"))
    asking = (customers.join(least, "user", "left").withColumn("least", F.coalesce("least", nothing))
              .join(F.broadcast(reach), F.col("length") * F.col("reach") >= F.col("least")))
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return (longest.union(_compared(asking, products, count)).withColumn("rank", rank).where(F.col("rank") <= count)
            .select("user", "rank", "item", "score"))


def product_recommendations(counters: DataFrame, count: int = 5, factors: int = 16, passes: int = 8, weight: float = 5.0,
                            regularisation: float = 0.1, seed: int = 1) -> DataFrame:
    """The ``count`` best new products per customer: ``user_business_id, rank, product_business_id, score``.

    Reads ``user_business_id``, ``product_business_id`` and ``order_cnt``;
    ``weight`` says how much more an ordered unit counts than none. Customers
    who ordered nearly everything get fewer products, those whose counts are all
    0 or null get none.
    """
    spark = counters.sparkSession
    shared_root(spark)  # long factorisations save their progress there
    area = fresh_area(spark, "recommendations")
    (counters.where("user_business_id IS NOT NULL AND product_business_id IS NOT NULL")
     .select("user_business_id", "product_business_id", "order_cnt").write.parquet(f"{area}/known"))
    known = spark.read.parquet(f"{area}/known")
    (known.join(numbered(known, "user_business_id", "user"), "user_business_id")
     .join(numbered(known, "product_business_id", "item"), "product_business_id")
     .select("user_business_id", "product_business_id", "user", "item", F.greatest(F.lit(0), F.coalesce("order_cnt", F.lit(0))).cast("float").alias("rating"))
     .write.parquet(f"{area}/ordered"))
    ordered = spark.read.parquet(f"{area}/ordered")
    liked = ordered.where("rating > 0")
    if liked.isEmpty():
        return spark.createDataFrame([], "user_business_id string, rank int, product_business_id string, score double")
    model = ALS(rank=factors, maxIter=passes, regParam=regularisation, alpha=weight, implicitPrefs=True, seed=seed,
                userCol="user", itemCol="item", ratingCol="rating").fit(liked.select("user", "item", "rating"))

    customers = model.userFactors.withColumnRenamed("id", "user").join(ordered.groupBy("user").agg(F.collect_set("item").alias("ordered")), "user")
    best = best_new_products(customers, model.itemFactors.withColumnRenamed("id", "item"), count, area)
    return (best.join(ordered.select("user", "user_business_id").distinct(), "user")
            .join(ordered.select("item", "product_business_id").distinct(), "item")
            .select("user_business_id", "rank", "product_business_id", "score"))


def product_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five new products for every customer of the enriched orders."""
    return product_recommendations(marts.product_counters(spark, tables_dir))
