"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "trades": """
        portfolio_id bigint, strategy string, opened_at timestamp_ntz, pnl decimal(20,4),
        instrument string, remark string, received_at timestamp_ntz""",
    "price_bars": """
        bar_id bigint, symbol string, bar_time timestamp_ntz, open_price double, high_price double,
        low_price double, close_price double, ma_9 double, ma_20 double, k double, d double,
        received_at timestamp_ntz""",
    "bar_files": "bar_file_id bigint, symbol string, file_name string, file_bytes binary",
    "report_files": """
        file_id bigint, portfolio_id bigint, layout string, file_name string,
        exported_at timestamp_ntz, file_bytes binary""",
    "sheet_rows": "sheet_row_id bigint, portfolio_id bigint, strategy string, date_text string, amount_text string",
    "strategy_weights": "weight_id bigint, portfolio_id bigint, strategy string, weight double, saved_at timestamp_ntz",
    "candidate_weights": "candidate_id bigint, portfolio_id bigint, strategy string, raw_weight decimal(8,4)",
    "frontier_points": """
        point_id bigint, portfolio_id bigint, volatility double, expected_return double, sharpe_ratio double""",
    "signal_scores": """
        score_id bigint, model_name string, symbol string, bar_time timestamp_ntz,
        prob_loss double, prob_timeout double, prob_profit double, scored_at timestamp_ntz""",
    "execution_costs": """
        cost_id bigint, portfolio_id bigint, lots int, notional_k double, spread_bps double,
        hold_minutes double, total_cost double""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
