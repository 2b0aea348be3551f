"""Remove near-duplicate lines using an exact set-similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008) with the bitmap filter of Sandes, Teodoro and
Melo (2020), implemented with Spark built-in functions only. No filter produces false negatives.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    getbit,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shiplens.llm.frames import Workspace, cached, exact_ratio, materialize, settings
from shiplens.operators.frames import union_all, with_columns_once
from shiplens.operators.joins import lookup_join

# Maximum length of an array that every task holds: the token counters or a Bloom filter.
MAX_CELLS = 1 << 20

# A token with at least this count may belong to a large cluster of similar lines.
_FREQUENT_TOKEN_THRESHOLD = 256
_LEADERS_PER_TOKEN = 3

# Near-duplicates usually share this many tokens starting at the prefix's end; other lines rarely do.
_FAMILY_TOKENS = 3

# Lines with at least this many tokens saturate a 64-bit bitmap, so they use 128 bits.
_LONG_LINE_THRESHOLD = 64

# Posting lists are joined in this many passes, so that only a subset is on disk at a time.
_NUM_PASSES = 2

_WHITESPACE_CHARS = "\t\v\f\r"

# A line's position in the corpus. "version" hashes the text to distinguish rows with the same id.
_POSITION_COLUMNS = ["doc", "line_no"]
_LINE_COLUMNS = [*_POSITION_COLUMNS, "version"]
_POSTING_COLUMNS = [*_POSITION_COLUMNS, "size", "rest", "bitmap", "upper_bitmap"]


def remove_repeated_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each line whose Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are compared as sets of lowercased tokens split on ASCII whitespace, and are ordered by
    document id, then line number. An earlier line counts as a match even if it is also removed.

    Returns all input rows and columns with the deduplicated text, plus ``n_lines`` (non-blank
    lines) and ``n_removed``, which overwrite existing columns with those names. Blank lines and
    null or empty texts are preserved. Rows with a null id are excluded from matching and returned
    unchanged. Duplicate rows have the same position, so they all retain the same lines. Lines are
    never truncated for comparison, and empty input produces empty output.
    """
    row = col("row")
    df = documents.select(struct("*").alias("row")).withColumns(
        {"doc": row[id_column], "version": xxhash64(row[text_column])}
    )
    text = row[text_column].cast("string")
    with Workspace(documents.sparkSession, dictionaries=False) as workspace:
        lines = workspace.store(_get_first_occurrences(df, text))
        duplicates = _SimilarityJoin(lines, threshold, workspace).later_matches()
        retained_lines = materialize(_collect_retained_lines(lines, duplicates))

    df = lookup_join(
        df, retained_lines.hint("shuffle_hash"), ["doc", "version"], "left"
    )
    count_columns = ["n_lines", "n_removed"]
    columns = [
        (col("remaining") if name == text_column else row[name]).alias(name)
        for name in documents.columns
        if name.lower() not in count_columns
    ]
    return _rebuild_text(df, text).select(*columns, *count_columns)


def _get_first_occurrences(df: DataFrame, text: Column) -> DataFrame:
    """Return the first occurrence of each distinct ``line``. Duplicates are combined map-side."""
    lines = df.filter(col("doc").isNotNull()).select(
        "doc", "version", posexplode(split(text, "\n")).alias("line_no", "line")
    )
    return (
        lines.filter(_has_tokens(col("line")))
        .groupBy(lower(_normalize_whitespace(col("line"))).alias("line"))
        .agg(F.min(struct(*_LINE_COLUMNS)).alias("first"))
        .select("first.*", "line")
    )


def _collect_retained_lines(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect, per document, the line numbers in ``lines`` that aren't in ``duplicates``.

    They are aggregated as 64-bit masks, which is much cheaper than collecting them individually.
    """
    bit = call_function("shiftleft", lit(1).cast("long"), col("line_no"))
    block_key = ["doc", "version", col("line_no").bitwiseAND(-64).alias("start")]
    bitmasks = lines.select(*block_key, bit.alias("line"), lit(0).alias("match")).union(
        duplicates.select(*block_key, lit(0), bit)
    )
    start, bits = col("start"), col("bits")
    line_numbers = F.filter(
        sequence(start, start + length(F.bin(bits)) - 1),
        lambda _, position: getbit(bits, position) == 1,
    )
    return (
        # A document's lines are spread across partitions, so map-side aggregation wouldn't help.
        bitmasks.repartition("doc", "version")
        .groupBy("doc", "version", "start")
        .agg(bit_or("line").bitwiseAND(bitwise_not(bit_or("match"))).alias("bits"))
        .groupBy("doc", "version")
        .agg(flatten(collect_list(line_numbers)).alias("staying"))
    )


def _normalize_whitespace(line: Column) -> Column:
    """Replace other whitespace with spaces. Few lines have any, so checking first is cheaper."""
    normalized = reduce(
        lambda text, char: replace(text, lit(char), lit(" ")), _WHITESPACE_CHARS, line
    )
    return when(
        reduce(or_, map(line.contains, _WHITESPACE_CHARS)), normalized
    ).otherwise(line)


def _rebuild_text(df: DataFrame, text: Column) -> DataFrame:
    """Add ``remaining``, the text rebuilt from blank lines and the lines listed in ``staying``."""
    empty_array = array().cast("array<int>")
    lines = col("lines")
    df = with_columns_once(df, {"lines": split(text, "\n")})
    line_numbers = sequence(lit(0), array_size(lines) - 1)
    non_blank = coalesce(
        F.filter(line_numbers, lambda line_no: _has_tokens(lines[line_no])), empty_array
    )
    df = with_columns_once(df, {"filled": non_blank})
    removed = array_except("filled", coalesce("staying", empty_array))
    df = df.withColumn(
        "removed", when(col("doc").isNull(), empty_array).otherwise(removed)
    )
    remaining = transform(
        array_except(line_numbers, "removed"), lambda line_no: lines[line_no]
    )
    is_unchanged = array_size("removed") == 0
    return df.withColumns(
        {
            "remaining": when(is_unchanged, text).otherwise(
                array_join(remaining, "\n")
            ),
            "n_lines": array_size("filled").cast("long"),
            "n_removed": array_size("removed").cast("long"),
        }
    )


def _has_tokens(line: Column) -> Column:
    # Fast path: most lines start with a token, which a comparison detects without decoding them.
    return (line >= "!") | line.rlike(r"\S")


def _token_set(line_column: str) -> Column:
    return array_except(split(line_column, " "), array(lit("")))


def _parity_bitmap(bit_fn: Callable[[Column], Column]) -> Column:
    """Build a 64-bit bitmap, toggling one bit for each of the ``hashes`` where ``bit_fn`` returns 1."""
    return aggregate(
        "hashes",
        lit(0).cast("long"),
        lambda bits, token: bits.bitwiseXOR(
            call_function("shiftleft", bit_fn(token), token)
        ),
    )


def _sign_bit(token: Column) -> Column:
    return shiftrightunsigned(token.cast("long"), 63)


def _quantize_count(count: Column) -> Column:
    """Encode a count from 1 to 2 ** 32 in one byte, on a log scale with eight steps per doubling."""
    return least(floor(8 * log2(count)) - 128, lit(127)).cast("tinyint")


def _frequency_rank(level: Column, token: Column | int) -> Column:
    """Return a sort key that orders tokens rarest first: by quantised count, then by hash."""
    return shiftleft(level.cast("long"), 32) + token


def _is_frequent(rank: Column) -> Column:
    return rank >= _frequency_rank(
        _quantize_count(lit(_FREQUENT_TOKEN_THRESHOLD)), -(1 << 31)
    )


def _prefix_columns(df: DataFrame, prefix: str, names: list[str]) -> DataFrame:
    return df.withColumnsRenamed({name: prefix + name for name in names})


def _pack_posting() -> Column:
    """Pack a posting's ``size``, ``rest`` and ``settled`` into one long to reduce shuffle size."""
    size, suffix_length, is_duplicate = (
        col(name).cast("long") for name in ("size", "rest", "settled")
    )
    return (shiftleft(size, 32) + shiftleft(suffix_length, 1) + is_duplicate).alias(
        "packed"
    )


def _unpack_posting(prefix: str) -> dict[str, Column]:
    packed = col(prefix + "packed")
    return {
        prefix + "size": shiftright(packed, 32),
        prefix + "rest": shiftright(packed, 1).bitwiseAND((1 << 31) - 1),
        prefix + "settled": packed.bitwiseAND(1) == 1,
    }


def _position_struct(prefix: str = "") -> Column:
    return struct(*[col(prefix + name).alias(name) for name in _POSITION_COLUMNS])


class _SimilarityJoin:
    """A set-similarity self-join over a persisted table of distinct lines."""

    def __init__(
        self, lines: DataFrame, threshold: float, workspace: Workspace
    ) -> None:
        self._lines = lines
        self._store = workspace.store
        self._shared, self._whole = (
            lit(part).cast("long") for part in exact_ratio(threshold)
        )

    def later_matches(self) -> DataFrame:
        """Return the lines that are near-duplicates of an earlier line.

        One match is enough to confirm a duplicate, so each line is first compared with leaders:
        the earliest lines that share its ``family`` blocking key or one of its frequent tokens.
        This finds almost all near-duplicates in linear time, regardless of cluster size. The full
        join then skips pairs whose later line is already a known duplicate.
        """
        # Cache the token hashes so that lines are split only once for both counting and ranking.
        hashes = transform(_token_set("line"), lambda token: F.hash(token))
        with cached(
            self._lines.select(*_LINE_COLUMNS, hashes.alias("hashes"))
        ) as hashed_lines:
            prefixes = self._store(self._prefixes(hashed_lines))
        known_duplicates = self._verified(
            self._store(self._pairs_with_leaders(prefixes))
        )
        postings = self._postings(self._marked(prefixes, known_duplicates))
        candidates = union_all(
            self._store(
                self._open_pairs(
                    postings.filter(col("token") % _NUM_PASSES == pass_index)
                )
            )
            for pass_index in range(_NUM_PASSES)
        )
        return known_duplicates.unionByName(self._verified(candidates.distinct()))

    def _prefixes(self, hashed_lines: DataFrame) -> DataFrame:
        """Compute each line's ``size``, ``bitmap`` and ``prefix`` (sorted ranks of its rarest tokens).

        Counter and hash collisions only add candidates. ``family`` is a blocking key: lines that
        share it are likely to be near-duplicates.
        """
        num_counters = min(MAX_CELLS, 64 << self._lines.count().bit_length())

        def rank_token(token: Column) -> Column:
            # Making ranks non-nullable lets Spark sort them as primitives.
            return zeroifnull(
                _frequency_rank(
                    col("levels")[token.bitwiseAND(num_counters - 1)], token
                )
            )

        size = array_size("hashes")
        ranked_lines = hashed_lines.withColumn(
            "levels", self._token_levels(hashed_lines, num_counters).scalar()
        ).select(
            *_LINE_COLUMNS,
            size.alias("size"),
            _parity_bitmap(lambda _: lit(1).cast("long")).alias("bitmap"),
            when(size >= _LONG_LINE_THRESHOLD, _parity_bitmap(_sign_bit)).alias(
                "upper_bitmap"
            ),
            sort_array(transform("hashes", rank_token)).alias("prefix"),
        )
        max_unmatched = call_function(
            "div", col("size") * (self._whole - self._shared), self._whole
        )
        prefix_length = max_unmatched.cast("int") + 1
        return ranked_lines.withColumns(
            {
                "prefix": F.slice("prefix", 1, prefix_length),
                "family": xxhash64(F.slice("prefix", prefix_length, _FAMILY_TOKENS)),
            }
        )

    def _token_levels(self, hashed_lines: DataFrame, num_counters: int) -> DataFrame:
        """Return each counter's quantised count, in one array small enough to fit in CPU cache."""
        spark = hashed_lines.sparkSession
        # Every task emits a large fraction of the counters, so fewer tasks shuffle far less data.
        num_partitions = len(self._lines.inputFiles()) // 16 + 4
        tokens = hashed_lines.coalesce(num_partitions).select(
            explode("hashes").alias("token")
        )
        token_counters = tokens.select(
            col("token").bitwiseAND(num_counters - 1).alias("counter")
        )
        all_counters = spark.range(num_counters).select(col("id").cast("int"))
        totals = token_counters.union(all_counters).groupBy("counter").count()
        # Pack the counter and its quantised count into one integer to avoid sorting structs.
        packed = col("counter") * 256 + _quantize_count(col("count")) + 128
        sorted_totals = sort_array(collect_list(packed))
        levels = transform(
            sorted_totals, lambda total: (total % 256 - 128).cast("tinyint")
        )
        hash_map_conf = {
            "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
            "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
                max(10, num_counters.bit_length() - 1)
            ),
        }
        with settings(spark, hash_map_conf):
            return self._store(totals.agg(levels.alias("levels")))

    def _sieve(self, keys: DataFrame) -> Column:
        """Build a Bloom filter predicate on ``keys`` for pre-shuffle filtering. Allows false positives."""
        num_cells = min(MAX_CELLS, 1 << (keys.count() // 4).bit_length())
        key_hash = F.hash(*keys.columns)
        cell_index = shiftright(key_hash, 6).bitwiseAND(num_cells - 1)
        bit = call_function("shiftleft", lit(1).cast("long"), key_hash)
        empty_cells = keys.sparkSession.range(num_cells).select("id", lit(0))
        bitmasks = keys.select(cell_index, bit).union(empty_cells).toDF("cell", "bit")
        cells = bitmasks.groupBy("cell").agg(bit_or("bit").alias("bits"))
        sorted_cells = sort_array(collect_list(struct("cell", "bits")))
        bloom_filter = self._store(
            cells.agg(sorted_cells["bits"].alias("bits"))
        ).scalar()
        return bloom_filter[cell_index].bitwiseAND(bit) != 0

    def _marked(self, prefixes: DataFrame, known_duplicates: DataFrame) -> DataFrame:
        """Flag known duplicates as ``settled``. Only lines that pass the Bloom filter are shuffled."""
        maybe_duplicate = self._sieve(known_duplicates)
        flags = known_duplicates.withColumn("settled", lit(True))
        flagged_prefixes = self._store(
            prefixes.filter(maybe_duplicate).join(flags, _LINE_COLUMNS, "left")
        )
        all_prefixes = prefixes.filter(~maybe_duplicate).unionByName(
            flagged_prefixes, allowMissingColumns=True
        )
        return all_prefixes.fillna(False, ["settled"])

    def _postings(self, prefixes: DataFrame) -> DataFrame:
        """Explode to one row per prefix ``token``; ``rest`` counts that token and all later ones."""
        rank = col("rank")
        return prefixes.select(
            "*", posexplode("prefix").alias("position", "rank")
        ).withColumns(
            {
                "token": rank.bitwiseAND((1 << 32) - 1),
                "crowded": _is_frequent(rank),
                "rest": col("size") - col("position"),
            }
        )

    def _pairs_with_leaders(self, prefixes: DataFrame) -> DataFrame:
        """Return candidate pairs with the first line of each ``family`` and salted frequent token."""
        salt = pmod(F.hash("token", *_POSITION_COLUMNS), lit(_LEADERS_PER_TOKEN))
        postings = self._postings(prefixes).filter("crowded")
        salted_postings = postings.select(
            (col("token") * _LEADERS_PER_TOKEN + salt).alias("list"), *_POSTING_COLUMNS
        )
        blocking_keys = (
            prefixes.groupBy("family").count().filter(col("count") > 1).select("family")
        )
        block_members = prefixes.filter(self._sieve(self._store(blocking_keys)))
        block_members = block_members.withColumns(
            {"list": col("family"), "rest": col("size")}
        )
        postings = salted_postings.union(block_members.select(*salted_postings.columns))
        leaders = (
            postings.filter(self._is_indexed())
            .groupBy("list")
            .agg(
                F.min(struct(*_POSTING_COLUMNS)).alias("leader"),
                F.count("*").alias("holders"),
            )
            .filter(col("holders") > 1)
            .select("list", "leader.*")
        )
        leaders = _prefix_columns(leaders, "other_", _POSTING_COLUMNS).hint(
            "shuffle_hash"
        )
        return self._candidates(lookup_join(postings, leaders, "list"))

    def _open_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs whose later line isn't a known duplicate.

        The longer line probes with its full prefix, and the other is indexed by a shorter prefix.
        Frequent tokens have a second posting list of only unmatched lines, which known duplicates
        probe instead of the full list.
        """
        full_list_key = col("token") * 2
        unmatched_list_key = col("token") * 2 + 1
        is_frequent = col("crowded")
        is_duplicate = col("settled")
        probe_key = when(is_frequent & is_duplicate, unmatched_list_key).otherwise(
            full_list_key
        )
        index_keys = when(
            is_frequent & ~is_duplicate, array(full_list_key, unmatched_list_key)
        ).otherwise(array(full_list_key))
        payload_columns = [
            *_POSITION_COLUMNS,
            "bitmap",
            "upper_bitmap",
            _pack_posting(),
        ]
        probes = postings.select(probe_key.alias("list"), *payload_columns)
        index = postings.filter(self._is_indexed()).select(
            explode(index_keys).alias("list"), *payload_columns
        )
        size = col("size")
        other_size = col("other_size")
        is_canonical_order = (other_size < size) | (
            (other_size == size) & (col("other_doc") <= col("doc"))
        )
        is_later = (col("doc") > col("other_doc")) | (
            (col("doc") == col("other_doc")) & (col("line_no") > col("other_line_no"))
        )
        is_unresolved = ~when(is_later, is_duplicate).otherwise(col("other_settled"))
        pairs = probes.join(
            _prefix_columns(index, "other_", index.drop("list").columns), "list"
        )
        pairs = pairs.withColumns(_unpack_posting("") | _unpack_posting("other_"))
        return self._candidates(pairs, is_canonical_order & is_unresolved)

    def _is_indexed(self) -> Column:
        """Check whether a posting can be the first token shared with a match of equal or greater size."""
        return self._suffices(col("rest"), 2 * col("size"))

    def _candidates(
        self, pairs: DataFrame, condition: Column | bool = True
    ) -> DataFrame:
        """Return the line positions of pairs that pass the length, positional and bitmap filters."""
        total_size = col("size") + col("other_size")
        min_size = least("size", "other_size")
        max_size = greatest("size", "other_size")
        # Each token in the symmetric difference flips at most one bit.
        bitmap_xor = col("bitmap").bitwiseXOR(col("other_bitmap"))
        upper_xor = zeroifnull(
            col("upper_bitmap").bitwiseXOR(col("other_upper_bitmap"))
        )
        hamming_distance = bit_count(upper_xor) + bit_count(
            bitmap_xor.bitwiseXOR(upper_xor)
        )
        positions = (_position_struct(), _position_struct("other_"))
        return (
            # Apply the cheapest bound first; it rejects nearly every pair.
            pairs.filter(
                self._suffices(total_size - bit_count(bitmap_xor), 2 * total_size)
            )
            .filter(min_size * self._whole >= max_size * self._shared)
            .filter(self._suffices(total_size - hamming_distance, 2 * total_size))
            .filter(self._suffices(least("rest", "other_rest"), total_size) & condition)
            .filter("doc != other_doc OR line_no != other_line_no")
            .select(
                greatest(*positions).alias("later"), least(*positions).alias("earlier")
            )
            .select(
                "later.*",
                *[
                    col("earlier")[name].alias(f"other_{name}")
                    for name in _POSITION_COLUMNS
                ],
            )
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the later line of each candidate pair whose full token sets meet the threshold."""
        positions = candidates.select(
            inline(array(_position_struct(), _position_struct("other_")))
        ).distinct()
        positions = self._store(positions)
        lines = self._lines.filter(self._sieve(positions)).join(
            positions, _POSITION_COLUMNS, "left_semi"
        )
        lines = self._store(lines.withColumn("size", array_size(_token_set("line"))))
        other_lines = _prefix_columns(lines, "other_", lines.columns)
        pairs = lookup_join(candidates, lines, _POSITION_COLUMNS)
        pairs = lookup_join(
            pairs, other_lines, [f"other_{name}" for name in _POSITION_COLUMNS]
        )
        # Prepend a space so that the empty token is always excluded from the set difference.
        other_tokens = split(concat(lit(" "), "other_line"), " ")
        overlap = col("size") - array_size(
            array_except(split("line", " "), other_tokens)
        )
        total_size = col("size") + col("other_size")
        return self._store(
            pairs.filter(self._suffices(overlap, total_size))
            .select(*_LINE_COLUMNS)
            .distinct()
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold for set sizes summing to ``total_size``."""
        return overlap * (self._whole + self._shared) >= total_size * self._shared
