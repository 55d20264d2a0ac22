"""Secrets in texts: known forms by pattern, and other keys by how random they look.

Candidates are unbroken runs of letters, digits and the signs of base64.  The smallest
alphabet that holds a run is its encoding; against it three tests measure how far the
run is from uniformly random: chi-squared over the characters, the number of runs of one
kind of character (capitals, small letters, digits, signs), and the correlation of
neighbours.  What points away from random is squared and added up to one figure.

Runs without any digit are words and names, never reported.  They show which figures
ordinary runs have.  In each band of lengths this tells how many of the runs with digits
are ordinary too and how many of those would pass a limit; the limit is the highest that
keeps them a small share of all runs reported.

Only built-in Spark expressions are used.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, functions as F

#: Kind and pattern.  Assigned values of under six characters are dropped afterwards,
#: because a dropped match still uses up its text.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED = 6

#: A noncharacter that stands for the text of known secrets while others are sought.
_BLANK = "\uffff"
#: Whole runs that no known secret is part of.
RUN = rf"(?<![A-Za-z0-9+/_=\-{_BLANK}])[A-Za-z0-9+/_=-]{{20,}}+(?!{_BLANK})"

#: Encodings by their characters in order, smallest first.
ALPHABETS = (
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
)
_ONE_KIND = "[A-Z]+|[a-z]+|[0-9]+|[+/_=-]+"

#: No run further from random than this is reported: about 99.8% of true keys are nearer.
MOST_DEVIATION = 16.25
#: Share of ordinary runs among the random ones reported, at most, as expected.
FALSE_SHARE = 0.05
_STEPS = 65

_SPANS = "array<struct<start:int,end:int,value:string,kind:int>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches (whole, value) in order, each with the ``gap`` before it; last the rest of the text."""
    every = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    return F.arrays_zip(F.split(text, pattern).alias("gap"), every(0).alias("whole"), every(group).alias("value"))


def _rewritten(text: Column, pattern: str, new: Callable[[Column], Column], group: int = 0) -> Column:
    """The text with ``new`` of each match in its place."""
    part = lambda m: F.concat(m["gap"], F.coalesce(new(m), F.lit("")))
    return _once(text, lambda t: F.when(
        t.rlike(pattern), F.array_join(F.transform(_matches(t, pattern, group), part), "")
    ).otherwise(t))


def _found(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Spans of all matches by rising start, in code points; value is the match or its group."""
    none = F.array().cast(_SPANS)

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["gap"])
        end = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def spans(blocks: Column) -> Column:
        width = lambda sum_, match: sum_ + F.length(match["gap"]) + F.length(match["whole"])
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda found, block: F.concat(
            found, F.array(F.element_at(found, -1) + F.aggregate(block, F.lit(0), width))
        ))
        return _once(begins, lambda at: F.flatten(F.transform(blocks, lambda block, i: F.aggregate(
            block, F.struct(F.get(at, i).alias("at"), none.alias("spans")), step
        )["spans"])))

    # a growing array is copied at each step, so it starts afresh with every block
    blocks = lambda matches: F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(64)), lambda first: F.slice(matches, first, 64))
    matches = lambda t: F.filter(_matches(t, pattern, group), lambda m: m["whole"].isNotNull())
    return _once(text, lambda t: F.when(t.rlike(pattern), _once(_once(matches(t), blocks), spans)).otherwise(none))


def _deviation(value: Column) -> Column:
    """How far a run is from uniformly random characters of its encoding; 0 is closest."""
    bare = F.rtrim(value, F.lit("="))

    def encoding(alphabet: str) -> Column:
        kinds = [sum(c in kind for c in alphabet) / len(alphabet) for kind in (string.ascii_uppercase, string.ascii_lowercase, string.digits, "+/-_")]
        alike, thrice = sum(k**2 for k in kinds), sum(k**3 for k in kinds)
        return F.struct(F.lit(alphabet).alias("signs"), F.lit(alike).alias("alike"), F.lit(thrice).alias("thrice"))

    holds = (F.when(F.length(F.translate(bare, a, "")) == 0, encoding(a)) for a in ALPHABETS)

    def figures(x: Column) -> Column:
        """x: the run, its length n, its encoding and every character's place in it."""
        n, size, codes = x["n"].cast("double"), F.length(x["encoding"]["signs"]).cast("double"), x["codes"]
        times = lambda c: (x["n"] - F.length(F.replace(x["bare"], c))).cast("double")
        squares = F.aggregate(F.array_distinct(F.split(x["bare"], "")), F.lit(0.0), lambda s, c: s + F.pow(times(c), 2))
        free = size - 1
        uneven = F.greatest(size / n * squares - n, F.lit(0.0))
        # Wilson-Hilferty: the cube root of chi-squared is nearly normal
        evenness = (F.pow(uneven / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        # neighbours of one kind, and their variance: neighbouring pairs share a character
        alike, thrice = x["encoding"]["alike"], x["encoding"]["thrice"]
        spread = (n - 1) * alike * (1 - alike) + 2 * (n - 2) * (thrice - alike * alike)
        runs = F.when(spread > 1e-9, (n - F.regexp_count(x["bare"], F.lit(_ONE_KIND)) - (n - 1) * alike) / F.sqrt(spread)).otherwise(0.0)
        neighbours = F.arrays_zip(F.slice(codes, 1, x["n"] - 1).alias("a"), F.slice(codes, 2, x["n"] - 1).alias("b"))
        middle = (size - 1) / 2
        product = F.aggregate(neighbours, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
        serial = product / ((size * size - 1) / 12) / F.sqrt(n - 1)
        away = (F.pow(F.greatest(test, F.lit(0.0)), 2) for test in (evenness, runs, serial))
        return sum(away, F.lit(0.0))

    named = F.struct(bare.alias("bare"), F.coalesce(*holds, encoding(ALPHABETS[-1])).alias("encoding"))
    parts = _once(named, lambda x: F.struct(
        x["bare"].alias("bare"), x["encoding"].alias("encoding"), F.length(x["bare"]).alias("n"),
        F.transform(F.split(x["bare"], ""), lambda c: F.instr(x["encoding"]["signs"], c) - 1).alias("codes"),
    ))
    return F.when(F.length(bare) > 1, _once(parts, figures)).otherwise(F.lit(float("inf")))


def _band(value: Column) -> Column:
    """Band of lengths: 20 to 39 characters are 1, and each further band is twice as wide."""
    return F.floor(F.log2(F.length(value) / 10)).cast("int")


def _without_known(text: Column) -> Column:
    """The text with blanks over secrets of the known forms."""
    blanks = lambda m: F.repeat(F.lit(_BLANK), F.length(m["whole"]))
    text = _rewritten(text, ASSIGN, lambda m: F.when(F.length(m["value"]) >= LEAST_ASSIGNED, blanks(m)).otherwise(m["whole"]), 1)
    return _rewritten(_rewritten(text, ACCESS, blanks), HEX, blanks)


def band_limits(counts: Iterable[tuple[int, bool, int, int]]) -> dict[int, float]:
    """Limit of each band, from the number of different runs by (band, has digits, step of deviation, number).

    The last step holds all runs beyond ``MOST_DEVIATION``, where hardly any true key is.
    """
    bands: dict[int, tuple[list[int], list[int]]] = {}
    for band, digits, step, number in counts:
        bands.setdefault(band, ([0] * (_STEPS + 1), [0] * (_STEPS + 1)))[digits][step] += number
    limits = {}
    for band, (words, runs) in bands.items():
        # share of ordinary runs under each step; half a run more keeps few examples from proving much
        under = [(sum(words[:at]) + 0.5) / (sum(words) + 1) for at in range(_STEPS + 1)]
        ordinary = min(sum(runs), runs[_STEPS] / (1 - under[_STEPS]))
        fits = (at for at in range(_STEPS, 0, -1) if ordinary * under[at] <= FALSE_SHARE * sum(runs[:at]))
        limits[band] = next(fits, 0) * MOST_DEVIATION / _STEPS
    return limits


def randomness_limits(docs: DataFrame) -> dict[int, float]:
    """Per band of lengths, the deviation from random under which runs with digits are reported.

    Counts cover every text of ``docs``, equal runs once.  Bands without any run are absent.
    """
    text = _without_known(F.coalesce("text", F.lit("")))
    run = docs.select(F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("run")).where("run not rlike '^[0-9]+$'")
    step = F.least(F.floor(_deviation(F.col("run")) / (MOST_DEVIATION / _STEPS)), F.lit(_STEPS)).cast("int")
    counts = run.distinct().select(_band(F.col("run")).alias("band"), F.col("run").rlike("[0-9]").alias("digits"), step.alias("step"))
    # at most 66 steps in each of some 25 bands
    return band_limits(tuple(r) for r in counts.groupBy("band", "digits", "step").count().collect())


def _is_random(run: Column, limits: dict[int, float]) -> Column:
    """Whether a run is reported: it has digits and others, and looks random for its length."""
    bands = F.create_map(*(F.lit(x) for pair in (limits or {0: 0.0}).items() for x in pair))
    return F.when(run.rlike("[0-9]") & ~run.rlike("^[0-9]+$"), _deviation(run) < F.coalesce(bands[_band(run)], F.lit(0.0))).otherwise(False)


def secret_spans(text: Column, limits: dict[int, float]) -> Column:
    """All secrets of a text as (start, end, value, kind number), by start and then kind.

    Runs that overlap a secret of a known form are not reported again.  NULL counts as
    the empty text.
    """
    text = F.coalesce(text, F.lit(""))
    spans = F.concat(
        F.filter(_found(text, ASSIGN, 0, 1), lambda s: F.length(s["value"]) >= LEAST_ASSIGNED),
        _found(text, ACCESS, 1), _found(text, HEX, 2),
        F.filter(_found(_without_known(text), RUN, 3), lambda s: _is_random(s["value"], limits)),
    )
    by_start = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])
    return F.array_sort(spans, by_start)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text)."""
    return docs.select("doc_id", secret_spans(F.col("text"), randomness_limits(docs)).alias("spans"))


def mask_secrets(text: Column, limits: dict[int, float], mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every secret; overlapping ones share a mark.  NULL stays NULL."""
    blank = _rewritten(_without_known(text), RUN, lambda m: F.when(_is_random(m["whole"], limits), F.lit(_BLANK)).otherwise(m["whole"]))
    return F.regexp_replace(blank, f"{_BLANK}+", mark)
