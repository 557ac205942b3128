"""What the other side would have declared, for flows that only one country reports.

Flows reported by both sides show how much an importer's figure differs from an
exporter's: by product, and by the countries on either side.  What is learned
from them turns a one-sided figure into an estimate of the missing one.

Flows that both sides report get estimates too, to measure the error.  They are
dealt into folds, and a fold's estimates come from a fit on the others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrortrade.functions.arith import is_finite
from mirrortrade.operators.effects import effects_of_sums
from mirrortrade.operators.median import grouped_median
from mirrortrade.schemas import FLOW_KEY
from mirrortrade.sources.store import stored

FOLDS = 5
#: The fit on all flows, for those that one side reports.
ALL = FOLDS
#: Flows of the median product that a product's own flows are weighed against, and flows without effect for a country's.
_SMALL, _FEW = 10, 200
#: Gaps beyond this count as this much, so that wrong units do not move a country's effect.
_FAR = 0.5


def _present(c: str) -> Column:
    return is_finite(c) & (F.col(c) > 0)


def mirror_estimates(reconciled: DataFrame) -> DataFrame:
    """Both sides' declared values of every flow, and what each would be judged by the other's.

    An estimate is NULL unless the other side's value is finite and above 0.
    """
    both = _present("exporter_value_usd") & _present("importer_value_usd")
    fold = F.when(both, F.pmod(F.xxhash64(*FLOW_KEY), F.lit(FOLDS)).cast("int")).otherwise(ALL)
    rows = stored(
        reconciled.select(*FLOW_KEY, "exporter_value_usd", "importer_value_usd", fold.alias("fold"), F.when(both, F.log(F.col("importer_value_usd") / F.col("exporter_value_usd"))).alias("gap")),
        "mirror-gaps",
    )
    # Every flow serves the fits of all folds but its own.
    fits = F.explode(F.filter(F.lit(list(range(FOLDS + 1))), lambda f: f != F.col("fold"))).alias("fit")
    used = rows.where("fold < " + str(ALL)).select("exporter_iso", "importer_iso", "commodity_code", "gap", fits)
    products = _product_gaps(used)
    known = used.alias("u").join(products.alias("p"), _same_product("u", "p"), "left").select("u.fit", "exporter_iso", "importer_iso", (F.col("gap") - F.col("usual")).alias("rest"))
    countries = _country_gaps(known)

    rows = rows.withColumnRenamed("fold", "fit").alias("u").join(products.alias("p"), _same_product("u", "p"), "left").select("u.*", "p.usual")
    overall = products.groupBy("fit").agg(F.max("overall").alias("overall"))
    rows = rows.join(overall, "fit", "left")
    for role in ("exporter", "importer"):
        side = countries.where(F.col("role") == role).select(F.col("fit").alias("_fit"), F.col("iso").alias("_iso"), F.col("effect").alias(f"{role}_effect"))
        rows = rows.join(side, (F.col("fit") == F.col("_fit")) & (F.col(f"{role}_iso") == F.col("_iso")), "left").drop("_fit", "_iso")
    none = F.lit(0.0)
    margin = F.exp(F.coalesce("usual", "overall", none) + F.coalesce("exporter_effect", none) + F.coalesce("importer_effect", none))
    return rows.select(
        *FLOW_KEY, "exporter_value_usd", "importer_value_usd",
        F.when(_present("importer_value_usd"), F.col("importer_value_usd") / margin).alias("exporter_estimate_usd"),
        F.when(_present("exporter_value_usd"), F.col("exporter_value_usd") * margin).alias("importer_estimate_usd"),
    )


def _same_product(left: str, right: str) -> Column:
    return (F.col(f"{left}.fit") == F.col(f"{right}.fit")) & F.col(f"{left}.commodity_code").eqNullSafe(F.col(f"{right}.commodity_code"))


def _product_gaps(used: DataFrame) -> DataFrame:
    """Per fit and product: the median gap, drawn towards the median product's where there are few flows."""
    counts = used.groupBy("fit", "commodity_code").agg(F.count("*").alias("n"))
    medians = stored(grouped_median(used, ["fit", "commodity_code"], ["gap"], ["median"]), "product-gaps")
    found = counts.alias("u").join(medians.alias("p"), _same_product("u", "p")).select("u.*", "p.median")
    overall = F.percentile_approx("median", 0.5, 10_000).over(Window.partitionBy("fit"))
    found = found.withColumn("overall", overall)
    usual = (F.col("n") * F.col("median") + _SMALL * F.col("overall")) / (F.col("n") + _SMALL)
    return stored(found.select("fit", "commodity_code", "overall", usual.alias("usual")), "usual-gaps")


def _country_gaps(known: DataFrame) -> DataFrame:
    """Per fit, role and country: its effect on what the product leaves open, drawn towards none where it has few flows."""
    rest = F.greatest(F.least("rest", F.lit(_FAR)), F.lit(-_FAR))
    sums = known.where("exporter_iso IS NOT NULL AND importer_iso IS NOT NULL").groupBy("fit", "exporter_iso", "importer_iso").agg(F.count("*").alias("n"), F.avg(rest).alias("mean"))
    found = sums.toPandas()  # a row per fit and pair of countries
    rows = []
    for fit, part in found.groupby("fit"):
        sides = effects_of_sums(part["exporter_iso"], part["importer_iso"], part["n"], part["mean"])
        for role, (codes, effects, flows) in zip(("exporter", "importer"), sides):
            rows += [(int(fit), role, code, float(effect)) for code, effect in zip(codes, effects * flows / (flows + _FEW))]
    return known.sparkSession.createDataFrame(rows, "fit int, role string, iso string, effect double")


def estimate_errors(estimates: DataFrame, least: float = 10.0) -> DataFrame:
    """Per year, over flows with both values above ``least``: the median log error of the estimates, and of taking the other side's value."""
    own, other = F.col("exporter_value_usd"), F.col("importer_value_usd")
    rows = estimates.where(is_finite(own) & is_finite(other) & (own > least) & (other > least)).select(
        "year", F.abs(F.log(F.col("exporter_estimate_usd") / own)).alias("exporter_error"),
        F.abs(F.log(F.col("importer_estimate_usd") / other)).alias("importer_error"), F.abs(F.log(other / own)).alias("mirror_gap"),
    )
    rows = stored(rows, "estimate-errors")
    counts = rows.groupBy("year").agg(F.count("*").alias("flows"))
    names = ["exporter_error", "importer_error", "mirror_gap"]
    return counts.join(grouped_median(rows, ["year"], names), "year").select("year", "flows", *names)
