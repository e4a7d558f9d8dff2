"""Match free-text firm names in offers to the firms in the quote table.

Each rule is an equi-join on a key that identifies exactly one quoted firm. Ambiguous keys match
nothing, which avoids all-pairs name comparison and join fan-out on common words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    struct,
    translate,
    when,
)

from feescope.functions.names import (
    extract_brand,
    is_one_typo_apart,
    normalize_name,
    sorted_words,
    typo_keys,
)
from feescope.operators.joins import join_lookup
from feescope.schema import select_required
from feescope.workspace import materialize

# In shorter names, a one-character difference is more likely a different firm than a typo.
MIN_TYPO_LENGTH = 8


def _count_spellings(df: DataFrame) -> DataFrame:
    """Count rows per distinct firm name and add the normalized ``name``."""
    counts = df.dropna(subset="firm").groupBy("firm").agg(count("*").alias("n"))
    name = coalesce(normalize_name(col("firm")), "firm")
    return materialize(counts.withColumn("name", name))


def known_names(quotes: DataFrame) -> DataFrame:
    """Map each normalized ``name`` to its canonical ``firm``, with the alias type in ``known_as``.

    Spellings also vary within the quotes, so the most frequent one is canonical. A bare brand maps
    to the only longer name that starts with it, unless the brand alone is quoted more often.
    """
    names = (
        _count_spellings(select_required(quotes, ["firm"], "quotes"))
        .groupBy("name")
        .agg(
            min_by("firm", struct(-col("n"), "firm")).alias("firm"),
            F.sum("n").alias("n"),
        )
    )
    brands = (
        names.filter(col("name").contains(" "))
        .groupBy(extract_brand(col("name")).alias("name"))
        .agg(
            F.min("firm").alias("firm"),
            F.sum("n").alias("n"),
            count("*").alias("n_firms"),
        )
        .filter(col("n_firms") == 1)
        .select("name", "firm", "n", lit("brand").alias("known_as"))
    )
    candidates = names.withColumn("known_as", lit("spelling")).unionByName(brands)
    best_match = max_by(struct("firm", "known_as"), struct("n", length("firm")))
    return (
        candidates.groupBy("name")
        .agg(best_match.alias("claim"))
        .select("name", "claim.*")
    )


def _unique_firms_by_sorted_words(aliases: DataFrame) -> DataFrame:
    """Map each alias's sorted ``words`` to its firm, dropping keys shared by multiple firms."""
    return (
        aliases.groupBy(sorted_words(col("name")).alias("words"))
        .agg(F.min("firm").alias("reordered_firm"), F.max("firm").alias("last_firm"))
        .filter(col("reordered_firm") == col("last_firm"))
        .drop("last_firm")
    )


def _typo_matches(
    unmatched: DataFrame, aliases: DataFrame, min_length: int
) -> DataFrame:
    """Resolve ``unmatched`` names that are within one typo of exactly one firm, ignoring spaces."""

    def with_blocking_keys(names: DataFrame) -> DataFrame:
        eligible = names.filter(length("name") >= min_length)
        without_spaces = eligible.withColumn("letters", translate("name", " ", ""))
        return without_spaces.withColumn("key", explode(typo_keys(col("letters"))))

    entry = struct("firm", "letters")
    index = (
        with_blocking_keys(aliases)
        .groupBy("key")
        .agg(F.min(entry).alias("one"), F.max(entry).alias("other"))
    )
    joined = with_blocking_keys(unmatched.select("name").distinct()).join(index, "key")
    # For a key shared by several firms, the min and max are enough to reject the match as ambiguous.
    is_ambiguous = col("one.firm") != col("other.firm")
    name = col("letters")
    alias_name = col("one.letters")
    candidates = joined.filter(
        is_ambiguous | (name == alias_name) | is_one_typo_apart(name, alias_name)
    )
    return (
        candidates.groupBy("name")
        .agg(
            F.min("one.firm").alias("similar_firm"),
            F.max("other.firm").alias("last_firm"),
        )
        .filter(col("similar_firm") == col("last_firm"))
        .drop("last_firm")
    )


def match_firms(
    offers: DataFrame, quotes: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return one row per firm name in ``offers``, with the matching quoted firm and the rule used.

    ``match_rule`` is ``exact``, ``spelling`` (case, spacing, accents or punctuation differ),
    ``brand`` (first word only), ``order`` (word order differs), ``typo`` or ``none``. Typo matching
    applies only between names of at least ``min_typo_length`` characters; lowering it trades
    precision for recall.
    """
    offer_names = _count_spellings(
        select_required(offers, ("offer_id", "firm"), "offers").distinct()
    )
    offer_names = offer_names.withColumnsRenamed(
        {"firm": "offer_firm", "n": "n_offers"}
    )
    aliases = materialize(known_names(quotes))
    joined = join_lookup(
        offer_names, aliases, ["name"], "left", spread_by=["offer_firm"]
    )
    typo_matches = _typo_matches(
        joined.filter(isnull("firm")), aliases, min_typo_length
    )
    joined = joined.withColumn("words", sorted_words(col("name")))
    joined = join_lookup(
        joined,
        _unique_firms_by_sorted_words(aliases),
        ["words"],
        "left",
        spread_by=["offer_firm"],
    )
    rule = (
        when(col("offer_firm") == col("firm"), "exact")
        .when(isnotnull("firm"), col("known_as"))
        .when(isnotnull("reordered_firm"), "order")
        .when(isnotnull("similar_firm"), "typo")
        .otherwise("none")
    )
    return join_lookup(
        joined, typo_matches, ["name"], "left", spread_by=["offer_firm"]
    ).select(
        "offer_firm",
        coalesce("firm", "reordered_firm", "similar_firm").alias("matched_firm"),
        rule.alias("match_rule"),
        "n_offers",
    )


def with_matched_firms(offers: DataFrame, matches: DataFrame) -> DataFrame:
    """Deduplicate offers and replace firm names matched by ``match_firms`` with their canonical names."""
    firm_lookup = matches.select(col("offer_firm").alias("firm"), "matched_firm")
    joined = join_lookup(
        offers.distinct(), firm_lookup, ["firm"], "left", spread_by=["offer_id"]
    )
    return joined.withColumn("firm", coalesce("matched_firm", "firm")).select(
        *offers.columns
    )
