"""Two-way ridge regression solved as distributed Spark jobs.

Model: y ~ m + a[row_key] + c[col_key], minimizing
    sum over observations of (y - m - a - c)^2 + penalty * (sum a^2 + sum c^2)
with m unpenalized. The observations only enter through cells, one per
(row_key, col_key) pair with its count ``n`` and sum ``sy``, so the input is
first reduced to cells with a partially-aggregated ``groupBy``.

The normal equations are solved by conjugate gradients with a diagonal
(Jacobi) preconditioner. One iteration is one product with the normal
matrix, which is a join of the cells to the current effects plus two
``groupBy`` sums, and a few scalar dot products. The effects live in a
DataFrame with one row per effect, written to the shared work folder after
every iteration and read back, which cuts the plan and the lineage (so a lost
executor costs one iteration at most). The number of iterations depends on
the conditioning, not on the data size: a few dozen reach 1e-8 on review
data.

How the effects are joined to the cells is left to Spark, which knows their
size. A fit that does not settle within the allowed iterations is an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.sources.catalog import new_work_path

ROW, COL = "a", "c"


@dataclass
class RidgeFit:
    intercept: float
    effects: DataFrame  # kind ('a' for row keys, 'c' for column keys), key, effect
    iterations: int


def fit_two_way_ridge(
    cells: DataFrame,
    penalty: float = 1.0,
    tol: float = 1e-8,
    max_iter: int = 500,
) -> RidgeFit:
    """Fit the model on cells (row_key, col_key, n, sy); keys are strings."""
    spark = cells.sparkSession
    cells = cells.select("row_key", "col_key", F.col("n").cast("double"), F.col("sy").cast("double"))
    work_cells = new_work_path(spark, "ridge")
    cells.write.parquet(work_cells)
    cells = spark.read.parquet(work_cells)

    by_row = cells.groupBy("row_key").agg(F.sum("n").alias("cnt"), F.sum("sy").alias("rhs")).select(
        F.lit(ROW).alias("kind"), F.col("row_key").alias("key"), "cnt", "rhs"
    )
    by_col = cells.groupBy("col_key").agg(F.sum("n").alias("cnt"), F.sum("sy").alias("rhs")).select(
        F.lit(COL).alias("kind"), F.col("col_key").alias("key"), "cnt", "rhs"
    )
    totals = cells.agg(F.sum("n"), F.sum("sy")).first()
    n_total, rhs_m = float(totals[0] or 0.0), float(totals[1] or 0.0)
    if n_total == 0:
        empty = by_row.unionByName(by_col).select("kind", "key", F.lit(None).cast("double").alias("effect"))
        return RidgeFit(float("nan"), empty, 0)

    # Start at zero: residual = rhs, z = rhs / diag, p = z.
    v = by_row.unionByName(by_col).select(
        "kind",
        "key",
        (F.col("cnt") + F.lit(penalty)).alias("diag"),
        F.lit(0.0).alias("x"),
        F.col("rhs").alias("r"),
    )
    work = new_work_path(spark, "ridge")
    v.withColumn("p", F.col("r") / F.col("diag")).write.parquet(f"{work}/v0")
    v = spark.read.parquet(f"{work}/v0")
    x_m, r_m = 0.0, rhs_m
    z_m = r_m / n_total
    p_m = z_m
    start = v.agg(
        F.sum(F.col("r") * F.col("r") / F.col("diag")), F.sum(F.col("r") * F.col("r"))
    ).first()
    rz_v, rr_v = float(start[0] or 0.0), float(start[1] or 0.0)
    rz = rz_v + r_m * z_m
    rhs_norm = (rr_v + r_m * r_m) ** 0.5 or 1.0

    it = 0
    for it in range(1, max_iter + 1):
        pa = v.where(F.col("kind") == ROW).select(F.col("key").alias("row_key"), F.col("p").alias("pa"))
        pc = v.where(F.col("kind") == COL).select(F.col("key").alias("col_key"), F.col("p").alias("pc"))
        q = cells.join(pa, "row_key").join(pc, "col_key").select(
            "row_key", "col_key", (F.col("n") * (F.lit(p_m) + F.col("pa") + F.col("pc"))).alias("q")
        )
        # Each cell counts for its row and its column; dealt out after the joins, so that they run once.
        sides = F.array(
            F.struct(F.lit(ROW).alias("kind"), F.col("row_key").alias("key")),
            F.struct(F.lit(COL).alias("kind"), F.col("col_key").alias("key")),
        )
        aq = q.select("q", F.inline(sides)).groupBy("kind", "key").agg(F.sum("q").alias("aq"))
        with_ap = v.join(aq, ["kind", "key"], "left").withColumn(
            "ap", F.coalesce(F.col("aq"), F.lit(0.0)) + F.lit(penalty) * F.col("p")
        ).drop("aq").persist(StorageLevel.MEMORY_AND_DISK)
        # Everything the step needs, in one pass: p.Ap for the step length and
        # the pieces from which the new residual norms follow algebraically.
        ap, r, d, pv = F.col("ap"), F.col("r"), F.col("diag"), F.col("p")
        sums = with_ap.agg(
            F.sum(F.when(F.col("kind") == ROW, ap - F.lit(penalty) * pv)),
            F.sum(pv * ap),
            F.sum(r * ap / d),
            F.sum(ap * ap / d),
            F.sum(r * r / d),
            F.sum(r * r),
        ).first()
        ap_m, s_pap, s_rad, s_aad, rz_v, rr_v = (float(x or 0.0) for x in sums)
        # The current residual, exactly: stop once it is small enough.
        rz = rz_v + r_m * z_m
        if (rr_v + r_m * r_m) ** 0.5 <= tol * rhs_norm:
            with_ap.unpersist()
            break
        p_ap = s_pap + p_m * ap_m
        if p_ap <= 0:
            with_ap.unpersist()
            raise RuntimeError("the fit cannot go on: its system of equations is not positive definite")
        alpha = rz / p_ap
        x_m += alpha * p_m
        r_m -= alpha * ap_m
        z_m = r_m / n_total
        # r.z after the step, from sums already taken (Hestenes-Stiefel form).
        rz_new = max(rz_v - 2 * alpha * s_rad + alpha * alpha * s_aad, 0.0) + r_m * z_m
        beta = rz_new / rz if rz else 0.0
        z_new = (F.col("r") - F.lit(alpha) * F.col("ap")) / F.col("diag")
        with_ap.select(
            "kind",
            "key",
            "diag",
            (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
            (F.col("r") - F.lit(alpha) * F.col("ap")).alias("r"),
            (z_new + F.lit(beta) * F.col("p")).alias("p"),
        ).write.parquet(f"{work}/v{it}")
        with_ap.unpersist()
        v = spark.read.parquet(f"{work}/v{it}")
        p_m = z_m + beta * p_m
    else:
        raise RuntimeError(f"the fit did not settle within {max_iter} iterations")
    effects = v.select("kind", "key", F.col("x").alias("effect"))
    return RidgeFit(x_m, effects, it)
