"""Account linkage by exact or fuzzy name match within a context, excluding likely coincidences.

A context is a shared attribute. It can be selective, such as an address or phone number, or broad,
such as a city. The more accounts a context has and the more frequent a name's words are, the more
likely a name collision is and the weaker the match. Accounts are never compared pairwise: similar
names are matched through a shared join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    length,
    levenshtein,
    lit,
    md5,
    product,
    regexp_replace,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.functions.text import (
    build_affix_blocking_keys,
    build_single_edit_patterns,
)
from tallyhouse.operators.components import group_by_shared_keys
from tallyhouse.operators.skew import Lookup
from tallyhouse.sources.scratch import checkpoint

# A name is distinctive if its expected number of collisions within a context is below this.
MAX_EXPECTED_NAME_COLLISIONS = 0.02

# A fuzzy match requires a name this many times rarer, since any specific typo is unlikely.
_TYPO_PENALTY = 50

# Smoothing prior for word frequencies: each letter makes a word five times rarer. Observed
# frequencies outweigh the prior once there are more than _PRIOR_NAMES names.
_RARITY_PER_LETTER = 5
_PRIOR_NAMES = 200

# An account is considered shared if less than this fraction of its names are similar to its most
# frequent name, meaning within an edit distance of a quarter of that name's length.
_MIN_RELATED_SHARE = 0.25


def link_accounts(
    observations: DataFrame, max_collisions: float = MAX_EXPECTED_NAME_COLLISIONS
) -> DataFrame:
    """Return ``(account, group_id)`` for linked accounts, using the smallest as ``group_id``.

    ``observations`` has the columns ``account``, ``context`` and a normalised ``name``. Two
    accounts are linked if their names in a context are at most one edit apart and at least one is
    distinctive. Links are transitive. Shared accounts with mostly unrelated names, such as a shop
    counter, are never linked.
    """
    name = col("name")
    named_df = checkpoint(
        observations.filter(name != "").select("account", "context", name).distinct()
    )
    personal_df = Lookup(_find_shared_accounts(named_df), ["account"]).join(
        named_df, "anti"
    )
    scored_df = checkpoint(
        _with_expected_collisions(
            personal_df.filter(col("context").isNotNull()), named_df
        )
    )

    def build_match_keys(df: DataFrame, pattern: Column, penalty: int) -> DataFrame:
        # Digits must match exactly, since "Depot 12" is not a typo for "Depot 13".
        raw_key = concat_ws("|", "context", regexp_replace(name, r"\P{N}", ""), pattern)
        is_common = col("chance") * penalty >= max_collisions
        return df.select(
            "account", unhex(md5(raw_key)).alias("key"), is_common.alias("common")
        )

    variants = _filter_fuzzy_candidates(scored_df).withColumn(
        "variant", explode(build_single_edit_patterns(name))
    )
    fuzzy_keys = build_match_keys(variants, col("variant"), _TYPO_PENALTY)
    match_keys = checkpoint(build_match_keys(scored_df, name, 1).union(fuzzy_keys))

    # Skip keys with multiple common-name accounts: they may be unrelated, making a typo ambiguous.
    common_account_hash = when(col("common"), xxhash64("account"))
    is_shared = F.min(xxhash64("account")) != F.max(xxhash64("account"))
    is_linkable = (
        is_shared & F.min(common_account_hash).eqNullSafe(F.max(common_account_hash))
    ).alias("links")
    linkable_keys = Lookup(
        match_keys.groupBy("key").agg(is_linkable).filter("links"), ["key"]
    )
    return group_by_shared_keys(
        linkable_keys.join(match_keys, "semi"), "account", "key"
    )


def _find_shared_accounts(observations: DataFrame) -> DataFrame:
    name_counts = observations.groupBy("account", "name").count()
    top_names = name_counts.groupBy("account").agg(
        F.max(struct("count", "name"))["name"].alias("usual")
    )
    is_similar = 4 * levenshtein("name", "usual") <= length("usual")
    return (
        Lookup(top_names, ["account"])
        .join(name_counts)
        .groupBy("account")
        .agg(avg(is_similar.cast("int")).alias("related_share"))
        .filter(col("related_share") < _MIN_RELATED_SHARE)
    )


def _with_expected_collisions(
    observations: DataFrame, population: DataFrame
) -> DataFrame:
    """Add ``chance``, the expected number of unrelated accounts with the same name and context."""
    words = explode(array_distinct(split("name", " "))).alias("word")
    account_names = checkpoint(population.select("account", "name").distinct())
    n_names = account_names.count()
    name_words = (
        account_names.groupBy("name").agg(count("*").alias("n_own")).select("*", words)
    )
    word_counts = Lookup(
        name_words.groupBy("word").agg(F.sum("n_own").alias("n_all")), ["word"]
    )

    # Estimate word frequency from other names only, so a buyer's own accounts do not inflate it.
    prior = _PRIOR_NAMES * F.pow(lit(_RARITY_PER_LETTER), -length("word"))
    word_freq = (col("n_all") - col("n_own") + prior) / (n_names + _PRIOR_NAMES)
    name_freqs = (
        word_counts.join(name_words)
        .groupBy("name")
        .agg(product(word_freq).alias("share"))
    )

    context_sizes = observations.groupBy("context").agg(
        (count_distinct("account") - 1).alias("n_others")
    )
    shared_context_df = Lookup(
        context_sizes.filter(col("n_others") > 0), ["context"]
    ).join(observations)
    scored_df = Lookup(name_freqs, ["name"]).join(
        shared_context_df, keys_like=observations
    )
    return scored_df.select(
        *observations.columns, (col("n_others") * col("share")).alias("chance")
    )


def _filter_fuzzy_candidates(observations: DataFrame) -> DataFrame:
    """Return the observations that may be one edit away from another name in the same context.

    A name has dozens of single-edit variants but at most four prefix and suffix blocking keys, so
    blocking first prunes the many names that have no candidate match.
    """
    blocked_df = observations.withColumn(
        "half", explode(build_affix_blocking_keys(col("name")))
    )
    blocked_df = blocked_df.withColumn("half", xxhash64("context", "half"))
    has_multiple_names = F.min(xxhash64("name")) != F.max(xxhash64("name"))
    shared_keys = (
        blocked_df.groupBy("half")
        .agg(has_multiple_names.alias("shared"))
        .filter("shared")
    )
    return (
        Lookup(shared_keys, ["half"]).join(blocked_df, "semi").drop("half").distinct()
    )
