"""Most similar profiles by interest tags (Jaccard), exactly, without comparing all pairs.

For every profile with at least three tags, the five other profiles with
the highest Jaccard index of tag sets (ties to the smaller user_id).

Comparing every pair of profiles that share a tag grows with the square
of a popular tag's audience.  Profiles with the same tags are handled once, and sets of up to
``SMALL_SET`` tags, nearly all, are compared among each other by their subsets:

1. Each set B of size b emits its non-empty subsets X, giving a subset index with
   f_b(X) = users whose set has size b and contains X, and the few
   smallest user ids per (X, b).
2. For a set A, summing f_b over A's subsets of size j gives
   F_j = sum over users of C(|A ∩ B|, j); binomial inversion turns these
   into the exact number of users at every (b, |A ∩ B|) class, that is at
   every Jaccard value, so the similarity J* of the sixth-best user is
   known without looking at any pair.
3. Only index keys whose class reaches J* are joined in.  At most six
   users lie strictly above J*, so keeping the 12 smallest user ids per
   key is enough to break ties at J* by user id exactly.

Subsets double with every tag, so pairs with a larger set are found by their rarest tags instead.
Some real neighbours, found by chance through min-hashes, give a lower bound t of the sixth-best similarity.
Two sets of similarity t share a tag among the rarest (1 - t) of either's tags, so only those are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlens.session import work_dir

MIN_TAGS = 3
NEIGHBOURS = 5
# Users that can lie strictly above the cut (the profile itself included), plus the cut's share.
KEEP_PER_KEY = 2 * (NEIGHBOURS + 1)
SALT_BUCKETS = 64
# Tags of the largest sets that are compared by their subsets: 255 each.
SMALL_SET = 8
# Min-hashes per set, by which larger sets find some neighbours to begin with.
MIN_HASHES = 8


def _subsets(column: str) -> Column:
    """Every non-empty subset of a (small, sorted) tag array column, as sorted arrays."""
    return F.expr(f"transform(sequence(1, shiftleft(1, size({column})) - 1), "
                  f"m -> filter({column}, (t, j) -> (shiftright(m, j) & 1) = 1))")


def smallest_per_key(df: DataFrame, keys: list[str], value: str, m: int) -> DataFrame:
    """The ``m`` smallest ``value`` rows per key, in two salted rounds so a hot key is split."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(value), F.lit(SALT_BUCKETS)))
    first = Window.partitionBy(*keys, "_salt").orderBy(value)
    trimmed = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= m).drop("_r", "_salt")
    final = Window.partitionBy(*keys).orderBy(value)
    return trimmed.withColumn("_r", F.row_number().over(final)).filter(F.col("_r") <= m).drop("_r")


def _similarity(a: str, b: str) -> Column:
    return _jaccard(F.size(F.array_intersect(a, b)), F.size(a), F.size(b))


def _jaccard(inter: Column, a: Column, b: Column) -> Column:
    return inter.cast("double") / (a + b - inter).cast("double")


def _shortlist(found: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` most similar users of each set, from rows (a_set, user_id, sim)."""
    best = Window.partitionBy("a_set").orderBy(F.col("sim").desc(), F.col("user_id"))
    return found.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") <= keep)


def _small_neighbours(profiles: DataFrame, reps: DataFrame, neighbours: int) -> DataFrame:
    """(a_set, user_id, sim): the most similar users of each set, itself included, by the subsets of all sets."""
    sets = (profiles.groupBy("tset").agg(F.count(F.lit(1)).alias("n_users"), F.min("user_id").alias("a_id"))
            .withColumn("size", F.size("tset")))

    # Subset index: users per (subset, set size), and the smallest user ids per key.
    index = (sets.select("size", "n_users", F.explode(_subsets("tset")).alias("subset"))
             .groupBy("subset", "size").agg(F.sum("n_users").alias("f")))
    key_users = smallest_per_key(
        reps.select(F.size("tset").alias("size"), "user_id", F.explode(_subsets("tset")).alias("subset")),
        ["subset", "size"], "user_id", KEEP_PER_KEY)

    # Probe: each set's subsets against the index.  A set goes by its smallest user id, which is shorter than its tags.
    probe = sets.select("a_id", F.col("size").alias("a"),
                        F.explode(_subsets("tset")).alias("subset"))
    probe = probe.withColumn("j", F.size("subset"))
    hits = probe.join(index, "subset")
    power_sums = hits.groupBy("a_id", "a", "size", "j").agg(F.sum("f").alias("fj"))

    # Binomial inversion: users at intersection size i = sum_j (-1)^(j-i) C(j, i) F_j.
    choose = F.factorial("j") / (F.factorial("i") * F.factorial(F.col("j") - F.col("i")))
    sign = F.when(F.pmod(F.col("j") - F.col("i"), F.lit(2)) == 0, 1).otherwise(-1)
    classes = (power_sums.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("j"))))
               .groupBy("a_id", "a", "size", "i")
               .agg(F.sum(sign * choose.cast("long") * F.col("fj")).alias("n"))
               .filter(F.col("n") > 0)
               .withColumn("sim", _jaccard(F.col("i"), F.col("a"), F.col("size"))))

    # Cut: the similarity of the (neighbours + 1)-th user, the profile itself included.
    per_value = classes.groupBy("a_id", "sim").agg(F.sum("n").alias("n"))
    running = Window.partitionBy("a_id").orderBy(F.col("sim").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cut = (per_value.withColumn("cum", F.sum("n").over(running))
           .groupBy("a_id").agg(F.coalesce(F.max(F.when(F.col("cum") >= neighbours + 1, F.col("sim"))),
                                            F.min("sim")).alias("cut")))

    # Candidates: users listed under the keys whose class reaches the cut.
    keys = (probe.join(cut, "a_id").join(index.select("subset", "size"), "subset")
            .filter(_jaccard(F.col("j"), F.col("a"), F.col("size")) >= F.col("cut"))
            .select("a_id", "subset", "size"))
    found = keys.join(key_users, ["subset", "size"]).select("a_id", "user_id").distinct()
    scored = (found.join(profiles.withColumnRenamed("tset", "b_set"), "user_id")
              .join(sets.select("a_id", F.col("tset").alias("a_set")), "a_id")
              .withColumn("sim", _similarity("a_set", "b_set")))
    return _shortlist(scored.select("a_set", "user_id", "sim"), neighbours + 1).drop("_r")


def _by_rarity(sets: DataFrame, frequency: DataFrame) -> DataFrame:
    """A row per set and tag; ``before`` is the number of the set's rarer tags."""
    order = Window.partitionBy("tset").orderBy("n_sets", "tag")
    return (sets.withColumn("tag", F.explode("tset")).join(frequency, "tag")
            .withColumn("before", F.row_number().over(order) - 1).drop("n_sets"))


def _large_neighbours(reps: DataFrame, small: DataFrame, neighbours: int) -> DataFrame:
    """(a_set, user_id, sim): users at least as similar as the sixth-best, for pairs in which a set is large."""
    sets = reps.select("tset").distinct()
    is_large = F.size("tset") > SMALL_SET

    # A lower bound of the sixth-best similarity: from the small neighbours, or from users who share a min-hash.
    hashes = F.posexplode(F.array(*[F.array_min(F.transform("tset", lambda t, k=k: F.xxhash64(F.lit(k), t)))
                                    for k in range(MIN_HASHES)])).alias("k", "hash")
    asked = sets.filter(is_large).select(F.col("tset").alias("a_set"), hashes)
    hashed = reps.select("user_id", "tset", hashes).join(asked.select("k", "hash").distinct(), ["k", "hash"], "left_semi")
    met = (asked.join(smallest_per_key(hashed, ["k", "hash"], "user_id", KEEP_PER_KEY), ["k", "hash"])
           .select("a_set", "tset", "user_id").distinct()
           .select("a_set", "user_id", _similarity("a_set", "tset").alias("sim")))
    bounds = (_shortlist(met, neighbours + 1).select("a_set", "sim", "_r")
              .unionByName(_shortlist(small, neighbours + 1).select("a_set", "sim", "_r"))
              .filter(F.col("_r") == neighbours + 1).select(F.col("a_set").alias("tset"), F.col("sim").alias("bound")))

    frequency = sets.select(F.explode("tset").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_sets"))
    index = _by_rarity(sets, frequency)
    asking = (index.join(bounds, "tset", "left").withColumn("bound", F.coalesce("bound", F.lit(0.0)))
              .filter(F.col("before") <= F.size("tset") * (1 - F.col("bound")) + 1e-9)
              .select("tag", F.col("tset").alias("a_set"), F.col("before").alias("a_before"), "bound"))
    a, b = F.size("a_set"), F.size("tset")
    # The first tag that two sets share leaves at most this many in common.
    most = F.least(a - F.col("a_before"), b - F.col("before"))
    reachable = most * (1 + F.col("bound")) >= F.col("bound") * (a + b) - 1e-9
    pairs = (asking.filter(F.size("a_set") > SMALL_SET).join(index, "tag").filter(reachable)
             .unionByName(asking.filter(F.size("a_set") <= SMALL_SET).join(index.filter(is_large), "tag").filter(reachable)))
    near = (pairs.withColumn("sim", _similarity("a_set", "tset")).filter(F.col("sim") >= F.col("bound"))
            .select("a_set", "tset", "sim").distinct())
    return near.join(reps, "tset").select("a_set", "user_id", "sim")


def similar_users_by_tags(normalized: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    work_dir(normalized.sparkSession)
    # Read many times below, so the profiles are put together only once.
    profiles = normalized.filter(F.size("tags") >= MIN_TAGS).select("user_id", F.col("tags").alias("tset")).checkpoint()
    reps = smallest_per_key(profiles, ["tset"], "user_id", KEEP_PER_KEY)
    is_small = F.size("tset") <= SMALL_SET
    small = _small_neighbours(profiles.filter(is_small), reps.filter(is_small), neighbours)
    shortlist = (_shortlist(small.unionByName(_large_neighbours(reps, small, neighbours)), neighbours + 1)
                 .select("a_set", F.col("user_id").alias("neighbour_id"), F.col("sim").alias("similarity")))

    pairs = (profiles.join(shortlist, profiles["tset"] == shortlist["a_set"])
             .filter(F.col("user_id") != F.col("neighbour_id")))
    ranked = pairs.withColumn("neighbour_rank", F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.col("similarity").desc(), F.col("neighbour_id"))))
    return (ranked.filter(F.col("neighbour_rank") <= neighbours)
            .select("user_id", F.col("neighbour_rank").cast("int"), "neighbour_id", "similarity"))
