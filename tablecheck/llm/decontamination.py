"""Finding benchmark passages in training documents by spaced seeds, with built-in functions only.

A spaced seed hashes the words under the ones of a mask and ignores those under its zeros, so it still
matches where a word was replaced (Ma, Tromp and Li, "PatternHunter", 2002).
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.documents import select_id_and_text
from tablecheck.operators.skew import salted_lookup_join
from tablecheck.sources.scratch import stage

NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Seeds are taken from overlapping tiles, so that no row ever carries the words of a whole document.
TILE_WORDS = 256

# Up to this many 8-byte hashes are broadcast. More seeds are joined by a shuffle, with the same result.
MAX_BROADCAST_SEEDS = 8_000_000


def _get_set_bit_positions(mask: str) -> list[int]:
    return [place for place, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as a leak: ``window`` consecutive words, of which ``substitutions`` may differ.

    The masks must be able to avoid every placing of the substitutions, so that no overlap is missed.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self):
        if not self.masks or any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask consists of ones and zeros, and starts and ends with a one"
            )
        if not max(map(len, self.masks)) <= self.window <= 32:
            raise ValueError("The window must hold every mask, and at most 32 words")
        placings = [
            {shift + place for place in _get_set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placing.isdisjoint(replaced) for placing in placings):
                raise ValueError(
                    f"No mask avoids substitutions at the positions {replaced}"
                )

    @property
    def margin(self) -> int:
        """How many words before a seed its window can start."""
        return self.window - min(map(len, self.masks))

    @property
    def shared_ones(self) -> list[int]:
        """The positions at which every mask has a one. The first is always among them."""
        return [place for place, bits in enumerate(zip(*self.masks)) if "0" not in bits]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Per row: ``doc_id``, ``contaminated``, the leaked ``item_ids`` and the most ``agreeing_words`` in a window.

    ``benchmark`` has an ``item_id`` and a ``text``. Words are runs of letters and digits, in lower case.
    An item with fewer words than must agree has to occur whole, and one shorter than every mask is too
    short to be evidence. Where several items have the same passage, all of them are named.
    Null and empty texts match nothing. Rows that share an id, null included, share their verdict.
    """
    texts = select_id_and_text(documents)
    items = benchmark.select(F.col("item_id").alias("id"), "text")
    needed = F.least("n_words", F.lit(overlap.window - overlap.substitutions))
    test_places = _explode_word_positions(items, overlap, padding=1)
    test_seeds = _with_context(
        _generate_seeds(test_places, overlap), overlap
    ).withColumn("needed", needed)
    test_seeds = test_seeds.groupBy(
        "seed", F.col("context").alias("test_context"), "needed"
    )
    test_seeds = test_seeds.agg(F.sort_array(F.collect_set("id")).alias("items"))
    # A passage is verified once for all items that have it. Until then, a hash stands for their ids.
    test_seeds = stage(test_seeds.withColumn("item_set", F.xxhash64("items")))
    item_sets = stage(test_seeds.select("item_set", "items").distinct())
    test_seeds = test_seeds.drop("items")

    known = test_seeds.select("seed").distinct()
    n_seeds = test_seeds.count()
    if n_seeds <= MAX_BROADCAST_SEEDS:
        known = F.broadcast(known)
    places = _explode_word_positions(
        texts.withColumnRenamed("doc_id", "id"), overlap, padding=0
    )
    # The seeds of a place share one anchor. Anchors only save work, so they are used only if they fit too.
    if n_seeds + n_seeds // len(overlap.masks) <= MAX_BROADCAST_SEEDS:
        places = _filter_by_anchor(places, test_seeds, overlap)
    hits = _generate_seeds(places, overlap).join(known, "seed", "left_semi")
    # Only hits are shuffled. A much-leaked item spreads over all its seeds, which adaptive execution splits further.
    compared = (
        _with_context(hits, overlap)
        .join(test_seeds, "seed")
        .withColumn("equal", _build_match_bitmask(overlap))
    )
    windows = F.lit(
        [(2**overlap.window - 1) << shift for shift in range(overlap.margin + 1)]
    )
    verified = (
        compared.withColumn("window", F.explode(windows))
        .withColumn("agreeing", F.bit_count(F.col("equal").bitwiseAND(F.col("window"))))
        .filter("agreeing >= needed")
    )
    leaked_sets = verified.groupBy("id", "item_set").agg(
        F.max("agreeing").alias("agreeing")
    )
    named = salted_lookup_join(stage(leaked_sets), item_sets, ["item_set"]).withColumn(
        "item_id", F.explode_outer("items")
    )
    leaks = named.groupBy("id").agg(
        F.collect_set("item_id").alias("items"), F.max("agreeing").alias("agreeing")
    )
    return texts.join(leaks, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        F.col("agreeing").isNotNull().alias("contaminated"),
        F.coalesce(F.sort_array("items"), F.array()).alias("item_ids"),
        F.coalesce("agreeing", F.lit(0)).alias("agreeing_words"),
    )


def _explode_word_positions(
    texts: DataFrame, overlap: OverlapConfig, padding: int
) -> DataFrame:
    """A row per word. The two sides are padded differently, so nothing agrees beyond a text's ends."""
    words = F.transform(
        F.array_remove(F.split(F.lower("text"), NON_WORD_PATTERN), ""),
        lambda word: F.xxhash64(word),
    )
    before, after = (
        F.array_repeat(F.lit(padding).cast("long"), count)
        for count in (overlap.margin, overlap.window)
    )
    padded = texts.select("id", F.concat(before, words, after).alias("words"))

    reach = overlap.margin + overlap.window
    n_words = F.array_size("words") - reach
    tile_starts = F.sequence(F.lit(1), F.greatest(n_words, F.lit(1)), F.lit(TILE_WORDS))
    starts = padded.withColumn("start", F.explode(tile_starts))
    tiled = starts.select(
        "id",
        n_words.alias("n_words"),
        F.slice("words", "start", TILE_WORDS + reach).alias("tile"),
    )
    places = F.when(
        F.col("n_words") > 0, F.sequence(F.lit(0), F.size("tile") - reach - 1)
    )
    return tiled.withColumn("place", F.explode(places))


def _filter_by_anchor(
    places: DataFrame, test_seeds: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """The places whose anchor, the words that all masks cover, occurs in the benchmark.

    No seed can match anywhere else, so one short hash and one lookup stand in for a long one per mask.
    """

    def anchor(words: str, place: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, place + (overlap.margin + at)) for at in overlap.shared_ones)
        )

    known = test_seeds.select(
        anchor("test_context", F.lit(0)).alias("anchor")
    ).distinct()
    return places.join(
        F.broadcast(known),
        anchor("tile", F.col("place")) == F.col("anchor"),
        "left_semi",
    )


def _generate_seeds(places: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """A row per place and mask."""
    span = range(max(map(len, overlap.masks)))
    placed = places.withColumns(
        {
            f"word_{at}": F.get("tile", F.col("place") + (overlap.margin + at))
            for at in span
        }
    )
    seeds = [
        F.xxhash64(F.lit(n), *(f"word_{at}" for at in _get_set_bit_positions(mask)))
        for n, mask in enumerate(overlap.masks)
    ]
    return placed.withColumn("seed", F.explode(F.array(*seeds)))


def _with_context(seeds: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Each seed with the words of all windows that can contain it."""
    context = F.slice("tile", F.col("place") + 1, overlap.margin + overlap.window)
    return seeds.select("id", "n_words", "seed", context.alias("context"))


def _build_match_bitmask(overlap: OverlapConfig) -> Column:
    """A bit for each position at which the two contexts agree."""
    places = range(overlap.margin + overlap.window)
    return sum(
        F.shiftleft(
            (F.get("context", at) == F.get("test_context", at)).cast("long"), at
        )
        for at in places
    )
