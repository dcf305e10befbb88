"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (Luhn, number ranges) give the certain spans.  A
generator with high recall proposes further spans, which may overlap those: any
grouped number and e-mail addresses spelled out.  Boosted trees judge these by
their format and by the words before them.  The trees learn from all texts.
Their right examples are strict matches rewritten so that no strict pattern sees
them: telephone numbers without '+' and addresses spelled out; the wrong ones are
the proposals apart from strict matches.  The score from which a proposal counts is
set on a part of the examples that they didn't see.

All of it runs as DataFrame functions.
"""

from __future__ import annotations

import warnings
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.graph import materialize

#: Java patterns.  The possessive forms match what the greedy ones would, in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
PROPOSALS = (
    r"(?<![0-9])\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9])"
    r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[](?i:at)[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[](?i:dot)[)\]]) ?[A-Za-z0-9-]++)++"
)
LIKELY = "likely"  # kind of the spans that the trees add
BLOCK = 256  # matches handled together
CONTEXT = 24  # characters before a proposal that the trees look at
LEAST_EXAMPLES = 50
PRECISION = 0.9  # share of proposals above the score that must be right


def _digits(string: Column) -> Column:
    return F.regexp_replace(string, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def worth(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    places = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), worth)
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10 == 0


def _passes(kind: str, hit: Column) -> Column:
    digits = _digits(hit)
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _once(value: Column, use) -> Column:
    """``use`` of a value that is worked out once, not for every element that ``use`` goes through."""
    return F.transform(F.array(value), use)[0]


def _in_blocks(values: Column) -> Column:
    """An array in pieces of bounded length, so that work on long arrays stays in proportion to them."""
    last = F.greatest(F.ceil(F.size(values) / BLOCK) - 1, F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda number: F.slice(values, number * BLOCK + 1, BLOCK))


def _located(text: Column, hits: Column, pattern: str) -> Column:
    """``(start, end, hit, before)`` of each match, from the lengths of the matches and of what lies between.

    ``before`` is the end of the text between this match and the one before it.
    """
    spans = "array<struct<start:int,end:int,hit:string,before:string>>"

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        before = F.right(pair["gap"], F.lit(CONTEXT))
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def in_block(pairs: Column) -> Column:
        """Places within the block, and the block's length."""
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")), step)

    def add_block(done: Column, block: Column) -> Column:
        part = F.struct(done["at"].alias("shift"), block["spans"].alias("spans"))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["parts"], F.array(part)).alias("parts"))

    def shifted(part: Column) -> Column:
        return F.transform(part["spans"], lambda span: F.struct(
            (span["start"] + part["shift"]).alias("start"), (span["end"] + part["shift"]).alias("end"),
            span["hit"].alias("hit"), span["before"].alias("before"),
        ))

    def located(pairs: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<shift:int,spans:{spans}>>").alias("parts"))
        parts = F.aggregate(F.transform(_in_blocks(pairs), in_block), begin, add_block, lambda done: done["parts"])
        return F.flatten(F.transform(parts, shifted))

    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
    pairs = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"))
    return F.when(F.size(hits) > 0, _once(pairs, located)).otherwise(F.array().cast(spans))


def _kept(kind: str) -> Column:
    return F.filter(f"__{kind}", lambda span: _passes(kind, span["hit"]))


def _as_span(kind: str):
    order = [*KINDS, LIKELY].index(kind)
    return lambda span: F.struct(
        span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"), F.lit(kind).alias("kind")
    )


def _with_matches(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``__certain``, the spans of the strict patterns, and ``__proposed``, those of the generator."""
    docs = docs.withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
    patterns = PATTERNS | {LIKELY: PROPOSALS}
    docs = docs.withColumns({f"__{k}": F.regexp_extract_all("__text", F.lit(p), F.lit(0)) for k, p in patterns.items()})
    docs = docs.withColumns({f"__{k}": _located(F.col("__text"), F.col(f"__{k}"), p) for k, p in patterns.items()})
    certain = [F.transform(_kept(k), _as_span(k)) for k in KINDS]
    return docs.withColumn("__certain", F.array_sort(F.concat(*certain))).withColumnRenamed(f"__{LIKELY}", "__proposed")


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans``, sorted by place, that overlap none of ``others``."""

    def of_block(block: Column, others: Column) -> Column:
        around = F.struct(block[0]["start"].alias("start"), F.element_at(block, -1)["end"].alias("end"))
        near = F.filter(others, lambda other: (other["start"] < around["end"]) & (around["start"] < other["end"]))
        return _once(near, lambda near: F.filter(block, lambda span: ~_overlaps(span, near)))

    apart = _once(spans, lambda spans: F.flatten(F.transform(_in_blocks(spans), lambda block: of_block(block, others))))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), apart).otherwise(spans)


def _disguised(kind: str, span: Column) -> Column:
    """An address or telephone number as the generator, but no strict pattern, would find it."""
    hit = span["hit"]
    name, host = F.substring_index(hit, "@", 1), F.substring_index(hit, "@", -1)
    forms = {
        "email": F.array(F.concat(name, F.lit(" (at) "), F.replace(host, F.lit("."), F.lit(" (dot) "))), F.concat(name, F.lit("[at]"), host)),
        "phone": F.array(F.substring(hit, 2, 1000), F.regexp_replace(hit, r"^\+[0-9]{1,3}[ .()-]+|^\+", "0")),
    }[kind]
    forms = F.filter(F.array_distinct(forms), lambda form: F.regexp_extract(form, PROPOSALS, 0) == form)
    return F.transform(forms, lambda form: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), form.alias("hit"), span["before"].alias("before")
    ))


def _features(span: Column) -> dict[str, Column]:
    """Format of a proposal and what stands before it, as numbers."""
    hit = span["hit"]
    before = F.lower(span["before"])
    groups = F.regexp_replace(hit, "[0-9]+", "")
    return {
        "digits": F.length(_digits(hit)).cast("double"),
        "separators": F.length(groups).cast("double"),
        "plus": hit.startswith("+").cast("double"),
        "brackets": hit.contains("(").cast("double"),
        "dots": hit.contains(".").cast("double"),
        "address": hit.rlike("[A-Za-z]").cast("double"),
        "glued": before.rlike("[^\\s:(]$").cast("double"),
        "call_words": before.rlike("tel|phone|fax|call|mobile|whatsapp").cast("double"),
        "card_words": before.rlike("card|visa|account|iban|pay").cast("double"),
        "number_words": before.rlike("isbn|issn|doi|version|figure|table|page|year").cast("double"),
    }


def _tree_value(node, features: list[Column]) -> Column:
    """A fitted regression tree as a column of nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = (_tree_value(child, features) for child in (node.leftChild(), node.rightChild()))
    return F.when(features[split.featureIndex()] <= split.threshold(), left).otherwise(right)


def learn_proposals(docs: DataFrame, text_col: str = "text"):
    """Fit the trees on the proposals of all texts.

    Examples of equal features are learned as one with their number as its weight, so
    the trees' input stays small.  Returns a function from a proposal's features to
    whether it counts, or None where there are too few examples of either kind or no
    score is precise enough.
    """
    texts = _with_matches(docs.select(F.col(text_col).alias("text")).where("text is not null"), "text")
    disguised = [F.flatten(F.transform(_kept(kind), partial(_disguised, kind))) for kind in ("email", "phone")]
    apart = _apart(F.col("__proposed"), F.col("__certain"))
    labelled = [
        F.transform(spans, lambda span: F.struct(span.alias("span"), F.lit(label).alias("label")))
        for spans, label in ((F.concat(*disguised), 1.0), (apart, 0.0))
    ]
    proposed = texts.select(F.inline(F.concat(*labelled)))
    features = _features(F.col("span"))
    examples = proposed.select("label", (F.abs(F.xxhash64("span")) % 4 == 0).alias("held_out"), *(c.alias(n) for n, c in features.items()))
    examples = materialize(examples.groupBy(*examples.columns).agg(F.count("*").cast("double").alias("weight")))
    sizes = {row["label"]: int(row["n"]) for row in examples.where("not held_out").groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    if min(sizes.get(0.0, 0), sizes.get(1.0, 0)) < LEAST_EXAMPLES:
        warnings.warn(f"only certain personal data is found: the texts hold too few examples to learn from ({sizes})", stacklevel=2)
        return None
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(examples)
    # Some proposals taken as wrong are personal data; leaves of several examples don't learn these by heart.
    least_share = LEAST_EXAMPLES / 5 / sum(sizes.values())
    model = GBTClassifier(maxIter=8, maxDepth=3, minWeightFractionPerNode=least_share, weightCol="weight", seed=7).fit(
        rows.where("not held_out").select("label", "features", "weight")
    )

    def score(values: dict[str, Column]) -> Column:
        columns = list(values.values())
        trees = [_tree_value(t._call_java("rootNode"), columns) * w for t, w in zip(model.trees, model.treeWeights)]
        return 1 / (1 + F.exp(-2 * sum(trees[1:], trees[0])))

    judged = examples.where("held_out").select("label", "weight", F.floor(score({n: F.col(n) for n in features}) * 20).alias("step"))
    counts = judged.groupBy("step").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).orderBy(F.desc("step")).collect()
    good = seen = 0
    least = None
    for row in counts:  # at most 21 steps
        good, seen = good + row["right"], seen + row["n"]
        if good >= PRECISION * seen:
            least = row["step"] / 20
    return None if least is None else lambda values: score(values) >= least


def personal_spans(docs: DataFrame, text_col: str = "text", output_col: str = "found") -> DataFrame:
    """Add ``output_col``: personal data in each text as ``(start, order, end, kind)``, sorted, in code points.

    Certain spans have the kinds in ``KINDS`` and may overlap; ``likely`` spans
    are proposals apart from them that the trees accept.  NULL and empty texts
    give an empty array; all other columns stay as they are.
    """
    counts = learn_proposals(docs, text_col)
    found = _with_matches(docs, text_col)
    spans = F.col("__certain")
    if counts:
        apart = F.filter(_apart(F.col("__proposed"), F.col("__certain")), lambda span: counts(_features(span)))
        spans = F.array_sort(F.concat(spans, F.transform(apart, _as_span(LIKELY))))
    return found.withColumn(output_col, spans).drop("__text", "__certain", "__proposed", *(f"__{k}" for k in KINDS))
