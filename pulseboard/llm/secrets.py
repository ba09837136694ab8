"""Secrets in texts, found by patterns and by tests of randomness.

Known forms (assignments of passwords and keys, access key ids, long hex strings)
are found by pattern. Beyond them, keys are recognised by being random: every
long run of key characters is matched to the narrowest encoding that it fits, and
tested for even use of that encoding's alphabet (chi-squared), for alternation
(runs) and for dependence between neighbours (serial correlation). Strings that
fail are structured, as names and paths are. How far a string may fail is decided
for each length class over the whole input by Benjamini and Hochberg's procedure,
since short strings seldom fail and long ones do so by the smallest flaw.

Everything here is column expressions; texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Form:
    """A known form of secret: a match counts if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


FORMS = (
    Form(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Form("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A maximal run of 32 or more; shorter runs would only be dropped.
    Form("hex", r"[0-9a-f]{32,}", 0, 32),
)

#: Runs of at least 20 key characters. Only those that hold a digit are tested; asking for
#: it in the pattern would look through a long run again from each of its characters.
KEY_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"

#: Encodings, narrowest first: what a string in it looks like, and its alphabet.
ENCODINGS = (
    (r"^(?=.*[a-f])[0-9a-f]+$", DIGITS + LOWER[:6]),
    (r"^(?=.*[A-F])[0-9A-F]+$", DIGITS + LOWER[:6].upper()),
    (r"^(?=.*[A-Z])[A-Z2-7]+$", LOWER.upper() + "234567"),
    (r"^(?=.*[a-z])[0-9a-z]+$", DIGITS + LOWER),
    (r"^(?=.*[A-Z])[0-9A-Z]+$", DIGITS + LOWER.upper()),
    (r"^(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z]+$", DIGITS + LOWER + LOWER.upper()),
    (r"^(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z+/]+$", DIGITS + LOWER + LOWER.upper() + "+/"),
    (r"^(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z_-]+$", DIGITS + LOWER + LOWER.upper() + "_-"),
)

#: P-values are counted in steps of a twentieth of a power of ten, down to 1e-20.
STEPS, LAST_STEP = 20, 400


#: An array is copied whenever it grows, so a scan gathers its states in blocks of this size.
BLOCK = 512


def scan(values: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each value, as an aggregate passes through them."""

    def of_block(before: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            F.array(before),
            lambda states, value: F.concat(states, F.array(step(F.element_at(states, -1), value))),
            lambda states: F.slice(states, 2, BLOCK),
        )

    def of_blocks(values: Column) -> Column:
        last = F.greatest(F.floor((F.size(values) - 1) / BLOCK), F.lit(0)).cast("int")
        return F.aggregate(
            F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(values, n * BLOCK + 1, BLOCK)),
            F.array(F.array(zero)),
            lambda states, block: F.concat(
                states, F.array(of_block(F.element_at(F.element_at(states, -1), -1), block))
            ),
            lambda states: F.flatten(F.slice(states, F.lit(2), F.size(states))),
        )

    # One pass over a one-element array keeps the values from being computed for each block.
    return F.flatten(F.transform(F.array(values), of_blocks))


def found_spans(text: Column, kind: str, pattern: str, keep: Callable[[Column, Column], Column], group: int = 0) -> Column:
    """Spans of a pattern's matches, leftmost first and without overlap, in characters.

    ``keep`` takes a match's group and its length and says whether it counts. The
    text between matches tells where each one starts.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)),
        hits,
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size")),
    )

    def move(at: Column, next_one: Column) -> Column:
        start = at["end"] + next_one["gap"]
        return F.struct(start.alias("start"), (start + next_one["size"]).alias("end"))

    begin = F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))
    each = F.zip_with(
        scan(sizes, begin, move),
        groups,
        lambda at, value: F.when(
            keep(value, F.length(value)),
            F.struct(F.lit(kind).alias("kind"), at["start"].alias("start"), at["end"].alias("end")),
        ),
    )
    spans = F.filter(each, lambda span: span.isNotNull())
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def with_rank(spans: Column, rank: int) -> Column:
    """Spans as structs that sort by start and then by the rank of their kind."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")
        ),
    )


def without_overlap(ranked: Column, last: int) -> Column:
    """Spans with their ranks, in order, without those of the last rank that overlap others."""
    ends = scan(
        ranked,
        F.lit(0).cast("long"),
        lambda end, x: F.when(x["rank"] < last, F.greatest(end, x["end"])).otherwise(end),
    )
    starts = scan(
        F.reverse(ranked),
        F.lit((1 << 63) - 1),
        lambda start, x: F.when(x["rank"] < last, x["start"]).otherwise(start),
    )
    each = F.arrays_zip(ranked.alias("span"), ends.alias("end"), F.reverse(starts).alias("start"))
    alone = F.filter(
        each,
        lambda x: (x["span"]["rank"] < last)
        | ((x["end"] <= x["span"]["start"]) & (x["start"] >= x["span"]["end"])),
    )
    return F.transform(alone, lambda x: x["span"])


def known_spans(text: Column) -> dict[str, Column]:
    """The spans of each known form, by its kind."""
    return {
        form.kind: found_spans(
            text, form.kind, form.pattern, lambda _, size, least=form.least: size >= least, form.group
        )
        for form in FORMS
    }


def alphabet_of(token: Column) -> Column:
    """The alphabet of the narrowest encoding that a string fits; null without one."""
    pattern, alphabet = ENCODINGS[0]
    found = F.when(token.rlike(pattern), alphabet)
    for pattern, alphabet in ENCODINGS[1:]:
        found = found.when(token.rlike(pattern), alphabet)
    return found


def two_sided(z: Column) -> Column:
    """Chance of a standard normal value at least this far from 0 (logistic form)."""
    far = F.least(F.abs(z), F.lit(8.0))
    return 2.0 / (1.0 + F.exp(1.5976 * far + 0.07056 * far * far * far))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def randomness(token: Column) -> Column:
    """P-value of a string as evenly random characters of its encoding.

    The smallest of three tests' p-values, times three. Null if it has no encoding.
    """
    n = F.length(token).cast("double")
    zero = F.lit(0.0)

    def total(values: Column) -> Column:
        return F.aggregate(values, zero, lambda a, b: a + b)

    def of_alphabet(alphabet: Column) -> Column:
        size = F.length(alphabet).cast("double")
        centre = (size + 1) / 2

        def of_codes(codes: Column) -> Column:
            uses = F.transform(
                F.split(alphabet, ""),
                lambda c: F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
            )
            uneven = total(uses) * size / n - n
            chi = (uneven - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
            before, after = F.slice(codes, 1, F.length(token) - 1), F.slice(codes, 2, F.length(token) - 1)
            turns = F.zip_with(before, after, lambda a, b: ((a > centre) != (b > centre)).cast("double"))
            runs = (total(turns) - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
            products = F.zip_with(before, after, lambda a, b: (a - centre) * (b - centre))
            serial = total(products) / ((size * size - 1) / 12 * F.sqrt(n - 1))
            scores = F.array(F.greatest(chi, zero), runs, serial)
            return F.least(3 * F.array_min(F.transform(scores, two_sided)), F.lit(1.0))

        codes = F.transform(F.split(token, ""), lambda c: F.position(c, alphabet).cast("double"))
        return F.when(alphabet.isNotNull(), once(codes, of_codes))

    return once(alphabet_of(token), of_alphabet)


def length_class(size: Column) -> Column:
    return F.floor(F.log2(size)).cast("int")


def structured_below(texts: DataFrame, false_share: float) -> dict[int, float]:
    """For each length class, the p-value up to which a string counts as structured.

    Of the strings so set aside, at most ``false_share`` are random ones by
    expectation. P-values are counted in fixed steps, so that what is ranked is a
    small table whatever the input.
    """
    tokens = texts.where(F.col("text").rlike(KEY_RUN)).select(
        F.explode(F.regexp_extract_all("text", F.lit(KEY_RUN), F.lit(0))).alias("token")
    )
    tokens = tokens.where(F.col("token").rlike("[0-9]"))
    step = F.floor(-STEPS * F.log10(F.greatest(F.col("p"), F.lit(1e-30))))
    counts = (
        tokens.select(length_class(F.length("token")).alias("class"), randomness(F.col("token")).alias("p"))
        .dropna()
        .groupBy("class", F.least(step, F.lit(LAST_STEP)).alias("step"))
        .count()
    )
    below: dict[int, float] = {}
    steps: dict[int, list[tuple[int, int]]] = {}
    for size, at, n in counts.collect():  # at most 401 rows for each power of two
        steps.setdefault(size, []).append((at, n))
    for size, found in steps.items():
        total, rank, below[size] = sum(n for _, n in found), 0, 0.0
        for at, n in sorted(found, reverse=True):
            rank += n
            highest = 10 ** (-at / STEPS)
            if highest <= false_share * rank / total:
                below[size] = highest
    return below


def find_secrets(
    docs: DataFrame,
    false_share: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Spans of secrets in every text.

    Returns ``doc_id``, the columns named in ``keep``, and ``spans``: ``kind``
    (assign, access, hex or random), ``start`` and ``end`` in characters, the end
    exclusive, by start and then in that order of kinds. A random string that
    overlaps a known form isn't reported again.

    A null or empty text has no spans. Repeated rows are searched alike, and a
    null id stays null.
    """
    texts = docs.select(
        F.struct(F.col(id_col).alias("doc_id"), *keep).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    below = structured_below(texts, false_share)
    pairs = [F.lit(x) for pair in below.items() for x in pair]
    limits = F.create_map(*pairs) if pairs else F.create_map(F.lit(0), F.lit(1.0))
    text = F.col("text")

    def looks_random(token: Column, size: Column) -> Column:
        random = F.coalesce(randomness(token) > limits[length_class(size)], F.lit(False))
        return F.when(token.rlike("[0-9]"), random).otherwise(False)

    found = texts.withColumns(
        {**known_spans(text), "random": found_spans(text, "random", KEY_RUN, looks_random)}
    )
    kinds = [*(form.kind for form in FORMS), "random"]
    ranked = F.concat(*[with_rank(F.col(kind), rank) for rank, kind in enumerate(kinds)])
    listed = found.select("row", F.sort_array(ranked).alias("ranked"), F.size("random").alias("new"))
    last = len(FORMS)
    spans = F.transform(
        F.when(F.col("new") > 0, without_overlap(F.col("ranked"), last)).otherwise(F.col("ranked")),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return listed.select("row.*", spans.alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by a mark; a null text stays null.

    Spans come in order; those that overlap share a mark. To reach a character, all before
    it are passed, so gaps are cut from the part of the text that a block of spans covers.
    """

    def reach(state: Column, span: Column) -> Column:
        return F.struct(
            state["end"].alias("after"),
            span["start"].cast("int").alias("start"),
            F.greatest(state["end"], span["end"].cast("int")).alias("end"),
        )

    def marked(part: Column, base: Column, edge: Column) -> Column:
        gap = F.substring(part, edge["after"] - base + 1, edge["start"] - edge["after"])
        return F.when(edge["start"] >= edge["after"], F.concat(gap, F.lit(mark))).otherwise("")

    def of_block(block: Column) -> Column:
        base = F.element_at(block, 1)["after"]
        part = F.substring(text, base + 1, F.element_at(block, -1)["end"] - base)
        # A one-element array keeps the part from being cut again for each span.
        return F.array_join(
            F.flatten(
                F.transform(F.array(part), lambda p: F.transform(block, lambda edge: marked(p, base, edge)))
            ),
            "",
        )

    def of_edges(edges: Column) -> Column:
        last = F.floor((F.size(edges) - 1) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(edges, n * BLOCK + 1, BLOCK))
        rest = F.substring(text, F.element_at(edges, -1)["end"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks, of_block), ""), rest)

    zero = F.struct(F.lit(0).alias("after"), F.lit(0).alias("start"), F.lit(0).alias("end"))
    done = F.element_at(F.transform(F.array(scan(spans, zero, reach)), of_edges), 1)
    return F.when(F.size(spans) > 0, done).otherwise(text)
