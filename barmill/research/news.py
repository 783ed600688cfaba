"""Daily features derived from news headlines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barmill.functions.sql import to_aliased_columns
from barmill.operators.sessions import number_sessions, with_sessions_closed


def aggregate_news_by_session(
    headlines: DataFrame, trading_days: DataFrame, window: int = 5
) -> DataFrame:
    """Compute headline count, mean sentiment and a rolling ``window``-session count per symbol and session with news.

    Each headline is assigned to the first session that closes after publication, to avoid look-ahead bias.
    """
    exploded = headlines.filter("published_at IS NOT NULL").selectExpr(
        "headline_id", "published_at", "sentiment", "explode(symbols) AS symbol"
    )
    mentions = with_sessions_closed(
        exploded.filter("symbol IS NOT NULL").distinct(), trading_days, "published_at"
    )
    session_stats = mentions.groupBy(
        "symbol", *to_aliased_columns(session="sessions_closed")
    ).agg(
        *to_aliased_columns(headline_count="count(1)", mean_sentiment="avg(sentiment)")
    )
    rolling_count = f"sum(headline_count) OVER (PARTITION BY symbol ORDER BY session RANGE {window - 1} PRECEDING)"
    return session_stats.join(
        broadcast(number_sessions(trading_days)), "session"
    ).selectExpr(
        "symbol",
        "date",
        "headline_count",
        "mean_sentiment",
        f"{rolling_count} AS headlines_{window}d",
    )
