"""Readable default rules: mining, counting, combining, selecting and applying.

A rule is a Spark SQL predicate; NULL means no hit. Counting many rules is one aggregate with a
``count_if`` per rule. Selection searches work on the table of distinct hit patterns (rows
grouped by which candidate rules they hit), which is bounded by the rule set, not the rows.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MISSING = -9999.0

#: Hit-pattern tables up to this many rows are scored on the driver; larger ones in Spark.
DRIVER_PATTERNS = 100_000


@dataclass(frozen=True)
class Rule:
    rule_id: int
    condition: str


def hit(condition: str) -> Column:
    """1 when the predicate holds, 0 when it is false or NULL."""
    return F.coalesce(F.expr(condition), F.lit(False))


def _fmt(x: float) -> str:
    return repr(float(x))


def filled(col: str) -> str:
    return f"coalesce({col}, {_fmt(MISSING)})"


def tree_paths(model, features: Sequence[str], work: str, leaves_only: bool = True, max_len: int | None = None) -> list[list[str]]:
    """Root-to-node paths of a fitted MLlib tree as lists of conditions on ``coalesce(x, -9999)``.

    The tree is read from its saved node table (``id, leftChild, rightChild, split``).
    """
    path = os.path.join(work, f"tree-{uuid.uuid4().hex[:8]}")
    model.write().overwrite().save(path)
    spark = SparkSession.getActiveSession()
    nodes_df = spark.read.parquet(os.path.join(path, "data"))
    cols = nodes_df.columns
    if "nodeData" in cols:
        nodes_df = nodes_df.select("treeID", "nodeData.*") if "treeID" in cols else nodes_df.select("nodeData.*")
    return _paths_from_nodes(nodes_df.collect(), features, leaves_only, max_len)


def _paths_from_nodes(nodes, features, leaves_only, max_len):
    by_tree: dict[int, dict[int, object]] = {}
    for n in nodes:
        tid = n["treeID"] if "treeID" in n.asDict() else 0
        by_tree.setdefault(tid, {})[n["id"]] = n
    out = []
    for tid, nodes_by_id in sorted(by_tree.items()):
        children = {c for n in nodes_by_id.values() for c in (n["leftChild"], n["rightChild"]) if c >= 0}
        root = next(i for i in nodes_by_id if i not in children)
        stack = [(root, [])]
        while stack:
            nid, conds = stack.pop()
            node = nodes_by_id[nid]
            is_leaf = node["leftChild"] < 0
            if conds and (not leaves_only or is_leaf) and (max_len is None or len(conds) <= max_len):
                out.append(conds)
            if is_leaf:
                continue
            split = node["split"]
            feat = features[split["featureIndex"]]
            thr = split["leftCategoriesOrThreshold"][0]
            stack.append((node["rightChild"], conds + [f"{filled(feat)} > {_fmt(thr)}"]))
            stack.append((node["leftChild"], conds + [f"{filled(feat)} <= {_fmt(thr)}"]))
    return out


def _tree_input(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    cols = [F.coalesce(F.col(f).cast("double"), F.lit(MISSING)).alias(f) for f in features]
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df.select(*cols, F.col(target).cast("double").alias("label"))
    )
    return assembled.select("features", "label")


def tree_rules(df: DataFrame, features: Sequence[str], target: str, work: str, max_depth: int = 4, min_leaf: int = 50, seed: int = 42) -> list[Rule]:
    """One rule per leaf of a decision tree fitted with NULL as -9999; full-precision thresholds.

    The tree is a regression on the 0/1 target: a classification tree would merge neighbouring
    leaves whose majority is the same, however much their bad rates differ."""
    data = _tree_input(df, features, target)
    model = DecisionTreeRegressor(maxDepth=max_depth, minInstancesPerNode=min_leaf, seed=seed, maxBins=64).fit(data)
    paths = tree_paths(model, features, work)
    if not paths:
        return [Rule(1, "TRUE")]
    return [Rule(i + 1, " AND ".join(p)) for i, p in enumerate(paths)]


def rule_counts(df: DataFrame, rules: Sequence[Rule], target: str, by: str | None = None) -> DataFrame:
    """Per rule (and per ``by`` group): hits, good, bad, bad rate (NULL without hits), support and
    lift against the group's overall bad rate. All rules are counted in one scan."""
    aggs = [F.count(F.lit(1)).alias("_N"), F.count_if(F.col(target) == 1).alias("_B")]
    for r in rules:
        h = hit(r.condition)
        aggs += [
            F.count_if(h).alias(f"t{r.rule_id}"),
            F.count_if(h & (F.col(target) == 1)).alias(f"b{r.rule_id}"),
            F.count_if(h & (F.col(target) == 0)).alias(f"g{r.rule_id}"),
        ]
    if not rules:
        schema = (f"{by} string, " if by else "") + "rule_id int, total long, good long, bad long, bad_rate double, support double, lift double"
        return df.sparkSession.createDataFrame([], schema)
    grouped = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    stack = ", ".join(f"{r.rule_id}, `t{r.rule_id}`, `g{r.rule_id}`, `b{r.rule_id}`" for r in rules)
    keep = [by] if by else []
    long = grouped.selectExpr(*keep, "_N", "_B", f"stack({len(rules)}, {stack}) as (rule_id, total, good, bad)")
    bad_rate = F.when(F.col("total") > 0, F.col("bad") / F.col("total"))
    return long.select(
        *keep,
        F.col("rule_id").cast("int").alias("rule_id"),
        F.col("total").cast("long").alias("total"),
        F.col("good").cast("long").alias("good"),
        F.col("bad").cast("long").alias("bad"),
        bad_rate.alias("bad_rate"),
        (F.col("total") / F.col("_N")).alias("support"),
        (bad_rate / (F.col("_B") / F.col("_N"))).alias("lift"),
    )


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Adds ``hits`` (0/1 per rule in order), ``any_rule_hit`` and ``rule_hit_count``."""
    hits = [hit(r.condition).cast("int") for r in rules]
    total = sum(hits[1:], hits[0]) if hits else F.lit(0)
    return df.withColumns(
        {
            "hits": F.array(*hits),
            "rule_hit_count": total.cast("int"),
            "any_rule_hit": (total > 0).cast("int"),
        }
    )


def combine_rules(df: DataFrame, rules: Sequence[Rule], target: str, max_combo: int = 2) -> DataFrame:
    """Every AND-combination of 1 to ``max_combo`` rules, counted in one scan. Output
    ``(rule_a, rule_b, n, bad, bad_rate, support, lift)``; singles have ``rule_a = rule_b``."""
    combos = []
    for k in range(1, max_combo + 1):
        combos += list(itertools.combinations(sorted(rules, key=lambda r: r.rule_id), k))
    aggs = [F.count(F.lit(1)).alias("_N"), F.count_if(F.col(target) == 1).alias("_B")]
    for i, combo in enumerate(combos):
        h = F.lit(True)
        for r in combo:
            h = h & hit(r.condition)
        aggs += [F.count_if(h).alias(f"n{i}"), F.count_if(h & (F.col(target) == 1)).alias(f"b{i}")]
    row = df.agg(*aggs).collect()[0]
    N, B = row["_N"], row["_B"]
    out = []
    for i, combo in enumerate(combos):
        n, b = int(row[f"n{i}"]), int(row[f"b{i}"])
        br = b / n if n else None
        out.append((combo[0].rule_id, combo[-1].rule_id, n, b, br, n / N if N else None, (br / (B / N)) if (br is not None and B) else None))
    return df.sparkSession.createDataFrame(out, "rule_a int, rule_b int, n long, bad long, bad_rate double, support double, lift double")


def decile_candidates(df: DataFrame, variables: Sequence[str], n_bins: int = 10) -> list[tuple[str, int, float, float, str]]:
    """Decile bin rules ``(variable, bin, lo, hi, predicate)`` ordered by variable, then bin."""
    from credere.operators.binning import fit_quantile_bins

    bins = fit_quantile_bins(df, variables, n_bins)
    out = []
    for v in sorted(bins):
        b = bins[v]
        inner = b.inner
        for i in range(1, b.n_bins + 1):
            lo, hi = b.bounds(i)
            parts = [f"{v} IS NOT NULL"]
            if i > 1:
                parts.append(f"{v} > {_fmt(inner[i - 2])}")
            if i < b.n_bins:
                parts.append(f"{v} <= {_fmt(inner[i - 1])}")
            out.append((v, i, lo, hi, " AND ".join(parts)))
    return out


def hit_patterns(df: DataFrame, conditions: Sequence[str], target: str) -> DataFrame:
    """Rows grouped by which conditions they hit: ``(mask, n, bad)``, bit i for condition i."""
    if len(conditions) > 63:
        raise ValueError("at most 63 candidate rules per pattern table")
    mask = F.lit(0).cast("long")
    for i, c in enumerate(conditions):
        mask = mask + F.when(hit(c), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    return df.groupBy(mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(target) == 1).alias("bad")
    )


def select_rules_greedy(df: DataFrame, candidates: Sequence[tuple], target: str, max_rules: int = 5) -> list[tuple]:
    """Pick up to ``max_rules`` candidates: each round the highest bad rate on rows not yet covered
    (first candidate on ties), then remove its rows. One aggregate per round over the pattern table."""
    conds = [c[-1] for c in candidates]
    pats = hit_patterns(df, conds, target).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        covered = 0
        picks = []
        for step in range(1, max_rules + 1):
            remaining = pats.where((F.col("mask").bitwiseAND(F.lit(covered))) == 0)
            aggs = []
            for i in range(len(conds)):
                on = (F.col("mask").bitwiseAND(F.lit(1 << i))) != 0
                aggs += [F.sum(F.when(on, F.col("n"))).alias(f"n{i}"), F.sum(F.when(on, F.col("bad"))).alias(f"b{i}")]
            row = remaining.agg(*aggs).collect()[0]
            best = None
            for i in range(len(conds)):
                n = row[f"n{i}"] or 0
                if n <= 0:
                    continue
                rate = (row[f"b{i}"] or 0) / n
                if best is None or rate > best[1]:
                    best = (i, rate, n)
            if best is None:
                break
            i, rate, n = best
            picks.append((step, candidates[i], int(n), rate))
            covered |= 1 << i
        return picks
    finally:
        pats.unpersist()


def select_rules_genetic(
    df: DataFrame,
    candidates: Sequence[tuple],
    target: str,
    n_generations: int = 50,
    pop_size: int = 30,
    max_rules: int = 5,
    mutation: float = 0.1,
    seed: int = 42,
) -> tuple[list[int], float, list[tuple[int, float]]]:
    """Seeded genetic search for up to ``max_rules`` rules whose OR maximizes
    ``bad_rate * sqrt(support)``. Each generation is scored by one aggregate over the pattern
    table. Keeps the top half, crosses parents drawn from the top ten, mutates at ``mutation``.
    Returns the chosen candidate indexes, their fitness and the best fitness per generation."""
    conds = [c[-1] for c in candidates]
    rng = random.Random(seed)
    pats = hit_patterns(df, conds, target).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        N = pats.agg(F.sum("n")).collect()[0][0] or 0
        k = len(conds)

        def random_ind():
            size = rng.randint(1, min(max_rules, k))
            return frozenset(rng.sample(range(k), size))

        small = pats.limit(DRIVER_PATTERNS + 1).count() <= DRIVER_PATTERNS
        local = [(int(r["mask"]), int(r["n"]), int(r["bad"])) for r in pats.collect()] if small else None

        def fitness_of(pop):
            if local is not None:
                out = []
                for ind in pop:
                    m = sum(1 << i for i in ind)
                    n = sum(c for mask, c, _ in local if mask & m)
                    b = sum(bb for mask, _, bb in local if mask & m)
                    out.append((b / n) * math.sqrt(n / N) if n and N else 0.0)
                return out
            aggs = []
            for j, ind in enumerate(pop):
                m = sum(1 << i for i in ind)
                on = (F.col("mask").bitwiseAND(F.lit(m))) != 0
                aggs += [F.sum(F.when(on, F.col("n"))).alias(f"n{j}"), F.sum(F.when(on, F.col("bad"))).alias(f"b{j}")]
            row = pats.agg(*aggs).collect()[0]
            out = []
            for j in range(len(pop)):
                n, b = row[f"n{j}"] or 0, row[f"b{j}"] or 0
                out.append((b / n) * math.sqrt(n / N) if n and N else 0.0)
            return out

        pop = [random_ind() for _ in range(pop_size)]
        history = []
        best_ind, best_fit = None, -1.0
        for g in range(n_generations):
            fits = fitness_of(pop)
            ranked = sorted(zip(fits, [sorted(p) for p in pop], pop), key=lambda t: (-t[0], t[1]))
            if ranked[0][0] > best_fit:
                best_fit, best_ind = ranked[0][0], ranked[0][2]
            history.append((g, ranked[0][0]))
            elite = [p for _, _, p in ranked[: pop_size // 2]]
            parents = [p for _, _, p in ranked[:10]]
            children = []
            while len(elite) + len(children) < pop_size:
                a, b = rng.choice(parents), rng.choice(parents)
                pool = sorted(a | b)
                size = rng.randint(1, min(max_rules, len(pool)))
                child = set(rng.sample(pool, size))
                if rng.random() < mutation:
                    if child and rng.random() < 0.5 and len(child) > 1:
                        child.remove(rng.choice(sorted(child)))
                    elif len(child) < max_rules:
                        child.add(rng.randrange(k))
                children.append(frozenset(child))
            pop = elite + children
        return sorted(best_ind), best_fit, history
    finally:
        pats.unpersist()


def association_rules(
    df: DataFrame,
    variables: Sequence[str],
    target: str,
    n_bins: int = 5,
    min_support: float = 0.05,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Rules from quantile-bin items (``'name:k'``, at most one per variable) to ``target = 1``.

    Every row holds at most one item per variable, so its candidate antecedents are the non-empty
    subsets of its items (at most ``2^len(variables) - 1``). Each row emits those subsets and one
    aggregate counts them all: exact supports, no candidate generation, no all-pairs step."""
    from credere.operators.binning import fit_quantile_bins

    bins = fit_quantile_bins(df, variables, n_bins)
    items = []
    for v in variables:
        b = bins.get(v)
        if b is None:
            items.append(F.lit(None).cast("string"))
        else:
            items.append(F.concat(F.lit(f"{v}:"), b.index(F.col(v)).cast("string")))
    arr = F.filter(F.array(*items), lambda x: x.isNotNull())
    rows = df.select(arr.alias("_items"), (F.col(target) == 1).alias("_y")).where(F.size("_items") > 0)
    subsets = F.expr(
        "transform(sequence(1, cast(pow(2, size(_items)) as int) - 1), "
        "m -> array_sort(filter(_items, (x, i) -> (shiftright(m, i) & 1) = 1)))"
    )
    exploded = rows.select(F.explode(subsets).alias("antecedent"), "_y")
    counts = exploded.groupBy("antecedent").agg(F.count(F.lit(1)).alias("n_a"), F.count_if("_y").alias("n_ay"))
    totals = df.agg(F.count(F.lit(1)).alias("N"), F.count_if(F.col(target) == 1).alias("P")).collect()[0]
    N, P = totals["N"], totals["P"]
    support = F.col("n_ay") / F.lit(N)
    conf = F.col("n_ay") / F.col("n_a")
    return counts.select(
        "antecedent", support.alias("support"), conf.alias("confidence"), (conf / F.lit(P / N)).alias("lift")
    ).where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))


def fit_rulefit(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    work: str,
    max_rule_length: int = 5,
    max_num_rules: int = 100,
    n_trees: int = 10,
    max_depth: int = 5,
    seed: int = 42,
):
    """RuleFit (Friedman and Popescu, 2008): candidate rules are the node paths (up to
    ``max_rule_length`` conditions) of a shallow random forest; an L1 logistic model over the rule
    indicators keeps at most ``max_num_rules``. Returns ``(rules, coefs, intercept)``."""
    data = _tree_input(train, features, target)
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=min(max_rule_length, max_depth), seed=seed, subsamplingRate=0.5, featureSubsetStrategy="sqrt").fit(data)
    paths = tree_paths(forest, features, work, leaves_only=False, max_len=max_rule_length)
    seen, conds = set(), []
    for p in paths:
        c = " AND ".join(p)
        if c not in seen:
            seen.add(c)
            conds.append(c)
    from pyspark.ml.functions import array_to_vector

    ind = F.array(*[hit(c).cast("double") for c in conds])
    vec = train.select(array_to_vector(ind).alias("features"), F.col(target).cast("double").alias("label"))
    vec = vec.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reg = 0.005
        while True:
            lr = LogisticRegression(regParam=reg, elasticNetParam=1.0, maxIter=60, standardization=False).fit(vec)
            coefs = lr.coefficients.toArray()
            kept = [i for i, c in enumerate(coefs) if abs(c) > 1e-8]
            if len(kept) <= max_num_rules:
                break
            reg *= 2
        coefs = lr.coefficients.toArray()
        rules = [Rule(j + 1, conds[i]) for j, i in enumerate(kept)]
        return rules, [float(coefs[i]) for i in kept], float(lr.intercept)
    finally:
        vec.unpersist()


def rule_score(rules: Sequence[Rule], coefs: Sequence[float], intercept: float) -> Column:
    """Probability from a rule model: ``logistic(intercept + sum coef * hit)``."""
    z = F.lit(intercept)
    for r, c in zip(rules, coefs, strict=True):
        z = z + F.lit(c) * hit(r.condition).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
