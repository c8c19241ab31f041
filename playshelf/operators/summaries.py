"""Dashboard aggregations over the current catalog. `games` has one row per game."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    avg,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from playshelf.functions.columns import map_of, row_count, total
from playshelf.operators.relational import (
    lookup_join,
    number_rows,
    repartition_for_compute,
    union_by_name,
    with_running_total,
)
from playshelf.sources.scratch import materialize

FACETS = ("genre", "tags", "languages")
PANEL_ATTRIBUTES = (
    *FACETS,
    *("name", "publisher", "price", "discount", "positive", "negative"),
    *("min_owners", "max_owners", "average_forever", "ccu"),
)
QUANTILE_METRICS = ("price", "average_forever", "ccu")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Bounds the relative rank error of each quantile to 0.1%.
QUANTILE_ACCURACY = 1000


def distinct_items(column: str) -> Column:
    """Deduplicate an array column and remove empty strings."""
    return array_remove(array_distinct(column), "")


def price_band() -> Column:
    price = col("price")
    return (
        when(price.isNull() | (price < 0), "unknown")
        .when(price == 0, "free")
        .when(price < 10, "under_10")
        .when(price < 30, "under_30")
        .otherwise("30_plus")
    )


def owner_band() -> Column:
    low = col("min_owners").cast("string")
    high = col("max_owners").cast("string")
    return coalesce(concat(low, lit("-"), high), lit("unknown"))


def publisher_name() -> Column:
    return coalesce("publisher", lit("Unknown"))


def estimated_owners() -> Column:
    """Sum the owner range midpoints, using exact decimal arithmetic so that equal sums tie."""
    bounds_sum = col("min_owners").cast("decimal(20)") + col("max_owners")
    return total(bounds_sum).cast("double") / 2


def review_counts() -> tuple[Column, Column]:
    """Return a game's positive and total review counts; both are null if either input is null."""
    positive = when(isnotnull("negative"), col("positive").cast("double"))
    return positive, positive + col("negative")


def summarize_genres(games: DataFrame) -> DataFrame:
    """Aggregate game count, prices, positive review share and concurrent players per genre.

    Games are pre-aggregated to one row per genre and price. The exact median is derived from
    the cumulative counts of those rows, so no task sorts all games in a genre.
    """
    positive, reviews = review_counts()
    price_points = (
        games.withColumn("genre", explode(distinct_items("genre")))
        .groupBy("genre", "price")
        .agg(
            count("*").alias("n_games"),
            count("price").alias("n_priced"),
            F.sum(positive).alias("positive"),
            F.sum(reviews).alias("reviews"),
            F.sum("ccu").alias("ccu"),
        )
    )
    cumulative = with_running_total(price_points, "genre", "price", "n_priced")
    price = col("price")
    running_count = col("up_to")
    half_count = col("in_all") / 2
    lower_median = F.min(when(running_count >= half_count, price))
    upper_median = F.min(when(running_count > half_count, price))
    return cumulative.groupBy("genre").agg(
        F.sum("n_games").alias("n_games"),
        try_divide(F.sum(price * col("n_priced")), F.sum("n_priced")).alias(
            "avg_price"
        ),
        ((lower_median + upper_median) / 2).alias("median_price"),
        try_divide(F.sum("positive"), F.sum("reviews")).alias("positive_share"),
        total("ccu").alias("total_ccu"),
    )


def estimate_genre_quantiles(games: DataFrame) -> DataFrame:
    """Compute approximate quantiles of each metric per genre using mergeable sketches."""
    metric_values = games.select(
        explode(distinct_items("genre")).alias("genre"),
        *[col(name).cast("double") for name in QUANTILE_METRICS],
    ).unpivot("genre", QUANTILE_METRICS, "metric", "value")
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        metric_values.filter(isnotnull("value"))
        .groupBy("genre", "metric")
        .agg(
            count("*").alias("n_values"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def rank_publishers(games: DataFrame) -> DataFrame:
    """Rank publishers by estimated owners and add their most played game. Ties share a rank."""
    # Bitwise NOT reverses the id order like negation does, but cannot overflow.
    popularity_key = struct("ccu", bitwise_not("appid"))
    publishers = games.groupBy(publisher_name().alias("publisher")).agg(
        count("*").alias("n_games"),
        estimated_owners().alias("est_owners"),
        max_by("appid", popularity_key).alias("top_appid"),
    )
    numbered = number_rows(
        publishers.orderBy(desc("est_owners"), "publisher"), "place"
    ).rows
    ranks = numbered.groupBy("est_owners").agg(F.min("place").alias("rank"))
    return lookup_join(
        numbered, ranks, ["est_owners"], "inner", spread_by="place"
    ).select("publisher", "rank", "n_games", "est_owners", "top_appid")


def build_price_owner_cube(games: DataFrame) -> DataFrame:
    """Aggregate game count and mean playtime by price and owner band; 'all' marks subtotals."""
    dimensions = ["price_band", "owner_band"]
    cells = games.groupBy(
        price_band().alias("price_band"), owner_band().alias("owner_band")
    ).agg(
        count("*").alias("n_games"),
        count("average_forever").alias("n_timed"),
        F.sum(col("average_forever").cast("double")).alias("playtime"),
    )
    # A placeholder row with null bands ensures a grand total even when there are no games.
    placeholder = games.sparkSession.range(0, 1, numPartitions=1).select()
    cube = union_by_name(cells, placeholder)
    for dim in dimensions:
        cube = cube.withColumn(dim, explode(array_compact(array(dim, lit("all")))))
    return cube.groupBy(dimensions).agg(
        total("n_games").alias("n_games"),
        try_divide(F.sum("playtime"), F.sum("n_timed")).alias("avg_playtime"),
    )


def count_facet_values(games: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` most frequent values of each facet and their share of all games."""
    facet_map = map_of({facet: distinct_items(facet) for facet in FACETS})
    rank = row_number().over(
        Window.partitionBy("facet").orderBy(desc("n_games"), "value")
    )
    return (
        games.select(explode(facet_map).alias("facet", "items"))
        .select("facet", explode("items").alias("value"))
        .groupBy("facet", "value")
        .agg(count("*").alias("n_games"))
        .select("facet", rank.alias("rank"), "value", "n_games")
        .filter(col("rank") <= top_k)
        .withColumn("share", col("n_games") / row_count(games))
    )


def find_frequent_tag_pairs(
    games: DataFrame, min_share: Fraction, min_games: int
) -> DataFrame:
    """Find tag pairs that co-occur in at least `min_games` games and `min_share` of all games.

    A pair cannot be more frequent than either tag, so infrequent tags are pruned first (Apriori).
    At most (mean tags per game) / `min_share` tags remain, which bounds the pairs per game.
    Pairs are generated once per distinct set of remaining tags.
    """
    game_tags = materialize(games.select("appid", distinct_items("tags").alias("tags")))
    n_games = game_tags.count()
    min_support = max(min_games, ceil(n_games * min_share))
    tag_rows = game_tags.select("appid", explode("tags").alias("tag"))
    tag_counts = tag_rows.groupBy("tag").agg(count("*").alias("uses"))
    frequent_tags = materialize(tag_counts.filter(col("uses") >= min_support))
    n_frequent = frequent_tags.count()
    baskets = (
        lookup_join(
            tag_rows,
            frequent_tags,
            ["tag"],
            "inner",
            spread_by="appid",
            lookup_size=n_frequent,
        )
        .groupBy("appid")
        .agg(sort_array(collect_list(struct("tag", "uses"))).alias("tags"))
        .groupBy("tags")
        .count()
    )
    following_tags = F.slice("tags", col("place") + 2, size("tags"))
    pairs = (
        repartition_for_compute(baskets)
        .select("*", posexplode("tags").alias("place", "a"))
        .select("count", "a", explode(following_tags).alias("b"))
        .groupBy(col("a.tag").alias("tag_a"), col("b.tag").alias("tag_b"))
        .agg(
            F.sum("count").alias("n_games"),
            F.max(col("a.uses").cast("double") * col("b.uses")).alias("chance"),
        )
    )
    lift = col("n_games") * float(n_games) / col("chance")
    return (
        pairs.filter(col("n_games") >= min_support)
        .withColumn("lift", lift)
        .drop("chance")
    )


def build_dashboard_panels(games: DataFrame) -> DataFrame:
    """Compute the same metrics for the whole catalog and each panel label, ranked by game count.

    Games are exploded by panel and label, so one aggregation feeds all charts. Ranks come from
    one distributed sort, minus each panel's offset. The catalog row holds the overall metrics.
    """
    games = materialize(games)
    labeled_games = _explode_panel_labels(games)
    group_keys = ["panel", "label"]
    positive, reviews = review_counts()
    most_played = max_by(struct("appid", "name"), struct("ccu", bitwise_not("appid")))
    metrics = labeled_games.groupBy(group_keys).agg(
        count("*").alias("n_games"),
        count_if(col("price") == 0).alias("n_free"),
        count_if(col("discount") > 0).alias("n_on_sale"),
        avg("price").alias("avg_price"),
        avg("average_forever").alias("avg_playtime"),
        try_divide(F.sum(positive), F.sum(reviews)).alias("positive_share"),
        estimated_owners().alias("est_owners"),
        total("ccu").alias("total_ccu"),
        most_played.alias("top"),
    )
    sorted_metrics = materialize(metrics).orderBy("panel", desc("n_games"), "label")
    numbered = number_rows(sorted_metrics, "place").rows
    offsets = numbered.groupBy("panel").agg(F.min("place").alias("first"))
    # The offsets have one row per panel, so they are safe to broadcast.
    return numbered.join(broadcast(offsets), "panel").select(
        "panel",
        (col("place") - col("first") + 1).cast("int").alias("rank"),
        *metrics.drop("panel", "top").columns,
        col("top.appid").alias("top_appid"),
        col("top.name").alias("top_name"),
        (col("n_games") / row_count(games)).alias("share_of_games"),
    )


def _explode_panel_labels(games: DataFrame) -> DataFrame:
    """Explode each game into one row per `panel` and `label` that it belongs to."""
    labels = {
        "catalog": array(lit("all")),
        "genre": distinct_items("genre"),
        "tag": distinct_items("tags"),
        "language": distinct_items("languages"),
        "publisher": array(publisher_name()),
        "price_band": array(price_band()),
        "owner_band": array(owner_band()),
    }
    panels = games.select("*", explode(map_of(labels)).alias("panel", "label"))
    return panels.withColumn("label", explode("label"))
