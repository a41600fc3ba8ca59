"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of four characters, built from
counts over all labelled texts. The models share sorted arrays of n-gram hashes,
with a column of log probabilities for each language. Models too large to be held
at once are looked up in several passes over the texts, whose sums are added. A
text gets the language of the lowest cross-entropy per character; a text that even
this language explains much worse than its own texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.tables import in_small_batches, stored

ORDER = 4
DISCOUNT = 0.75
#: Distinct n-grams of a language that a task counts before it hands them on.
HELD_GRAMS = 1 << 20
#: Most n-grams that one pass over the texts looks up. More of them take more passes.
PASS_GRAMS = 1 << 22
#: Most probabilities (n-grams times languages) of one pass.
PASS_CELLS = 1 << 24
#: Difference in cross-entropy between texts of a language that is taken as usual.
USUAL_SPREAD = 0.25
UNKNOWN = "und"
SPACE = 32


_SYMBOLS: dict[int, np.ndarray] = {}


def _letters() -> np.ndarray:
    """16-bit symbol of each code: letters stay, those beyond 16 bits share some symbols, and all else
    is a space. The last code stands for the higher ones, which hold no letters."""
    if not _SYMBOLS:
        _SYMBOLS[0] = np.array([SPACE if not chr(c).isalpha() else c if c < 1 << 16 else (c & 0xFFF) + 0x4E00 for c in range(1 << 18)], np.uint16)
    return _SYMBOLS[0]


def grams(text: str | None) -> np.ndarray:
    """Hashes of all windows of ``ORDER`` characters of a lowered text, in which
    runs of anything but letters are one space. Empty without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _letters()[np.minimum(codes, (1 << 18) - 1)]
    space = symbols == SPACE
    if space.all():
        return np.zeros(0, np.uint64)
    kept = symbols[np.concatenate([[True], ~(space[1:] & space[:-1])])]
    ends = np.full(ORDER - 1, SPACE, np.uint16)
    line = np.concatenate([ends, kept, ends[:1]]).astype(np.uint64)
    out = line[:len(line) - ORDER + 1].copy()
    for k in range(1, ORDER):
        out <<= np.uint64(16)
        out |= line[k:len(line) - ORDER + 1 + k]
    return out


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of n-grams per language, summed up before they leave the task."""
    held: dict[str, list] = {}

    def merged(lang):
        codes, counts = (np.concatenate(x) for x in zip(*held[lang]))
        distinct, place = np.unique(codes, return_inverse=True)
        return distinct, np.bincount(place, counts).astype(np.int64)

    for rows in batches:
        for lang, texts in rows.groupby("lang")["text"]:
            found = np.concatenate([grams(t) for t in texts])
            held.setdefault(lang, []).append(np.unique(found, return_counts=True))
            if len(held[lang]) > 8:
                held[lang] = [merged(lang)]
                if len(held[lang][0][0]) > HELD_GRAMS:
                    codes, counts = held.pop(lang)[0]
                    yield pd.DataFrame({"lang": lang, "code": codes.view(np.int64), "count": counts})
    for lang in held:
        codes, counts = merged(lang)
        yield pd.DataFrame({"lang": lang, "code": codes.view(np.int64), "count": counts})


def count_grams(labelled: DataFrame) -> DataFrame:
    """(lang, code, count) over all texts of ``labelled`` (lang, text)."""
    counts = in_small_batches(labelled).mapInPandas(_counted, "lang string, code long, count long")
    return stored(counts.groupBy("lang", "code").agg(F.sum("count").alias("count")), "grams")


def _passes(sizes: dict[str, int]) -> list[tuple[list[str], int, int]]:
    """What each pass looks up: languages, and which of how many pieces of their
    n-grams. Only a language that is too large for one pass is cut into pieces."""
    passes, group, held = [], [], 0
    for lang in sorted(sizes):
        if sizes[lang] > PASS_GRAMS:
            pieces = -(-sizes[lang] // PASS_GRAMS)
            passes += [([lang], piece, pieces) for piece in range(pieces)]
            continue
        if group and (held + sizes[lang] > PASS_GRAMS or (held + sizes[lang]) * (len(group) + 1) > PASS_CELLS):
            passes.append((group, 0, 1))
            group, held = [], 0
        group, held = [*group, lang], held + sizes[lang]
    return passes + [(group, 0, 1)] if group else passes


def _piece(codes, pieces: int):
    """The piece of an n-gram follows from its last character but one, so that all
    shorter n-grams it falls back on, single characters aside, are in the same piece."""
    return (codes >> np.uint64(16) & np.uint64(0xFFFF)) % np.uint64(pieces)


def train(labelled: DataFrame) -> dict:
    """The models of all languages of ``labelled`` (lang, text; neither NULL), with every n-gram.

    What fits into one pass has its ``levels`` in the result. Otherwise the
    result has ``passes``, each of them sent to the executors by itself.
    """
    counts = count_grams(labelled)
    sizes = {r["lang"]: r["count"] for r in counts.groupBy("lang").count().collect()}
    passes = _passes(sizes)
    if not passes:
        return {"languages": [], "levels": []}
    languages, sums, shared = sorted(sizes), np.zeros((3, len(sizes))), []
    for chosen, piece, pieces in passes:
        part = _part(counts, chosen, piece, pieces)
        part["at"] = np.searchsorted(languages, chosen)
        sums[:, part["at"]] += part.pop("sums")
        if len(passes) > 1:
            shared.append((part["at"], labelled.sparkSession.sparkContext.broadcast(part)))
    mean = sums[1] / sums[0]
    about = {"languages": languages, "mean": mean, "deviation": np.sqrt(np.maximum(sums[2] / sums[0] - mean ** 2, 0)), "limit": np.inf}
    return about | ({"passes": shared} if shared else part)


def _part(counts: DataFrame, languages: list[str], piece: int, pieces: int) -> dict:
    """The levels of one pass."""
    numbers = counts.sparkSession.createDataFrame(list(enumerate(languages)), "number int, lang string")
    rows = counts.join(F.broadcast(numbers), "lang")
    before = F.shiftright("code", 16).bitwiseAND(F.lit(0xFFFF))
    kept = rows.where(before % pieces == piece).select("number", "code", "count").toPandas()
    kept = kept.sort_values("number", kind="stable")
    ends = np.searchsorted(kept["number"], np.arange(len(languages) + 1))
    by_lang = [kept.iloc[a:b] for a, b in zip(ends, ends[1:])]
    singles = None
    if pieces > 1:  # what precedes a character is spread over all pieces
        pairs = rows.select(F.col("code").bitwiseAND(F.lit(0xFFFFFFFF)).alias("pair")).distinct()
        found = pairs.groupBy(F.col("pair").bitwiseAND(F.lit(0xFFFF)).alias("code")).count().orderBy("code").toPandas()
        singles = [(found["code"].to_numpy().astype(np.uint64), found["count"].to_numpy())]
    model = {"levels": [], "piece": piece, "pieces": pieces, "count": len(languages)}
    _add_levels(model, [x["code"].to_numpy().view(np.uint64) for x in by_lang], [x["count"].to_numpy() for x in by_lang], singles)
    return model


def _add_levels(model: dict, codes: list[np.ndarray], counts: list[np.ndarray], singles: list | None = None) -> None:
    """Add the levels from single characters up to the full order.

    Below the full order, an n-gram counts once for each character seen before it.
    ``singles`` are the counted characters, if ``codes`` are not all n-grams.
    """
    by_order = {ORDER: list(zip(codes, counts))}
    for n in range(ORDER - 1, 0, -1):
        mask = np.uint64((1 << 16 * n) - 1)
        by_order[n] = [np.unique(np.unique(c) & mask, return_counts=True) for c, _ in by_order[n + 1]]
    by_order[1] = singles or by_order[1]
    for n in range(1, ORDER + 1):
        level = {"codes": np.unique(np.concatenate([c for c, _ in by_order[n]])),
                 "contexts": np.unique(np.concatenate([c >> np.uint64(16) for c, _ in by_order[n]]))}
        seen = np.zeros((len(level["codes"]), len(codes)))
        left = np.ones((len(level["contexts"]), len(codes)))  # what an unseen context leaves to the level below
        for lang, (own, count) in enumerate(by_order[n]):
            context, place, kinds = np.unique(own >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(place, count)
            seen[np.searchsorted(level["codes"], own), lang] = (count - DISCOUNT) / total[place]
            left[np.searchsorted(level["contexts"], context), lang] = DISCOUNT * kinds / total
        level["left"] = np.log(left).astype(np.float32)
        rest = np.exp(_left(level, level["codes"]) + _log_probability(model, level["codes"] & np.uint64((1 << 16 * (n - 1)) - 1), n - 1))
        level["log"] = np.log(seen + rest).astype(np.float32)
        model["levels"].append(level)
    log = model["levels"][-1]["log"]
    own = [log[np.searchsorted(model["levels"][-1]["codes"], c), i].astype(float) for i, c in enumerate(codes)]
    model["sums"] = np.array([[w.sum(), -(w @ x), w @ x ** 2] for x, w in zip(own, counts)]).T


def _find(sorted_codes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(sorted_codes, codes), len(sorted_codes) - 1)
    return place, sorted_codes[place] == codes


def _left(level: dict, codes: np.ndarray) -> np.ndarray:
    place, found = _find(level["contexts"], codes >> np.uint64(16))
    return np.where(found[:, None], level["left"][place], np.float32(0))


def _log_probability(model: dict, codes: np.ndarray, n: int) -> np.ndarray:
    """Log probability, by language, of the last character of each n-gram."""
    if not n:
        return np.full((len(codes), model["count"]), -np.log(1 << 16), np.float32)
    level = model["levels"][n - 1]
    if not len(level["codes"]):
        return _log_probability(model, codes & np.uint64((1 << 16 * (n - 1)) - 1), n - 1)
    place, found = _find(level["codes"], codes)
    out = level["log"][place]
    if not found.all():
        new = codes[~found]
        out[~found] = _left(level, new) + _log_probability(model, new & np.uint64((1 << 16 * (n - 1)) - 1), n - 1)
    return out


def _totals(part: dict, codes: np.ndarray) -> np.ndarray:
    """Summed negative log probability, by language, of the n-grams that a pass looks up."""
    if part["pieces"] > 1:
        codes = codes[_piece(codes, part["pieces"]) == part["piece"]]
    total = np.zeros(part["count"])
    for start in range(0, len(codes), 1 << 15):
        total -= _log_probability(part, codes[start:start + (1 << 15)], ORDER).sum(axis=0, dtype=float)
    return total


def _verdict(model: dict, length: int, total: np.ndarray) -> tuple[str, float, float]:
    """Language, certainty from 0 to 1, and how many usual deviations the text's
    cross-entropy lies above that of the language."""
    if not length or not model["languages"]:
        return UNKNOWN, 0.0, 0.0
    entropy = total / length
    best = int(entropy.argmin())
    certainty = 1 / np.exp((entropy[best] - entropy) * 2 * np.sqrt(length)).sum()
    usual = model["deviation"][best] / np.sqrt(length) + USUAL_SPREAD
    return model["languages"][best], float(certainty), float((entropy[best] - model["mean"][best]) / usual)


def classify(model: dict, text: str | None) -> tuple[str, float, float]:
    """The verdict on a text by a model of one pass."""
    codes = grams(text)
    return _verdict(model, len(codes), _totals(model, codes) if len(codes) and model["languages"] else np.zeros(0))


FOUND = "lang string, score double, excess double"


def with_verdicts(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` plus the struct ``_found`` of the verdict on each text."""
    if "passes" in model:
        return _in_passes(in_small_batches(docs), model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(FOUND)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classify(shared.value, t) for t in texts], columns=["lang", "score", "excess"])

    return in_small_batches(docs).withColumn("_found", of("text"))


def _in_passes(docs: DataFrame, model: dict) -> DataFrame:
    """The verdicts from the sums of several passes, which meet by a digest of the text."""
    about = {k: v for k, v in model.items() if k != "passes"}
    size = len(model["languages"])
    places = np.concatenate([[size, *at] for at, _ in model["passes"]]).astype(int)
    keyed = docs.withColumn("_text_key", F.md5("text"))

    def one_pass(number: int, part) -> DataFrame:
        @F.pandas_udf("array<double>")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series([np.array([len(c), *_totals(part.value, c)], float) for c in map(grams, texts)], dtype=object)

        return keyed.where("text is not null").select("_text_key", F.lit(number).alias("pass"), of("text").alias("sums"))

    @F.pandas_udf(FOUND)
    def verdicts(sums: pd.Series) -> pd.DataFrame:
        added = [np.bincount(places, x, size + 1) for x in sums]
        return pd.DataFrame([_verdict(about, x[-1] / (places == size).sum(), x[:-1]) for x in added], columns=["lang", "score", "excess"])

    found = reduce(DataFrame.unionAll, [one_pass(i, part) for i, (_, part) in enumerate(model["passes"])])
    once = found.groupBy("_text_key", "pass").agg(F.first("sums").alias("sums"))
    joined = once.groupBy("_text_key").agg(F.sort_array(F.collect_list(F.struct("pass", "sums"))).alias("all"))
    judged = stored(joined.select("_text_key", verdicts(F.flatten("all.sums")).alias("_found")), "languages")
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("excess"))
    return keyed.join(judged, "_text_key", "left").withColumn("_found", F.coalesce("_found", nothing)).drop("_text_key")


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` and ``rejected``.

    NULL texts and texts without a letter get ``und``, score 0, and are rejected;
    so is every text if no labelled one was there to learn from.
    """
    limit = float(model.get("limit", np.inf))
    found = with_verdicts(docs, model)
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"),
                              "rejected": (F.col("_found.lang") == UNKNOWN) | (F.col("_found.excess") > limit)}).drop("_found")


def calibrated(model: dict, labelled: DataFrame) -> dict:
    """The model with a rejection limit well above what all but one in a thousand of the labelled texts reach."""
    reached = with_verdicts(labelled, model).agg(F.percentile_approx("_found.excess", 0.999, 10000)).first()[0]
    return model | {"limit": 1.5 * max(3.0, reached or 0.0)}


def learn(labelled: DataFrame) -> dict:
    """Models and rejection limit from ``labelled`` (lang, text); rows with a NULL are left out."""
    labelled = labelled.select("lang", "text").dropna()
    return calibrated(train(labelled), labelled)
