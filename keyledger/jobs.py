"""The catalogue of jobs by name, for the command line and for schedulers.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyledger.plans import arrivals, enrich, keyed, pairs, people, quality, scores, shops, visitors, visits, words
from keyledger.streaming import daily_metrics, dedup, in_order, json_enrich, leaderboard, visitor_summary, word_count

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # access log
    "parse_visit_log": visits.parse_visit_log,
    "daily_metrics": visits.daily_metrics,
    "daily_metrics_per_shop": visits.daily_metrics_per_shop,
    "monthly_metrics": visits.monthly_metrics,
    "visitor_summary": visits.visitor_summary,
    "daily_new_visitors": visits.daily_new_visitors,
    "daily_returning_visitors": visits.daily_returning_visitors,
    "daily_refunds": visits.daily_refunds,
    "top_visitors_per_day": visits.top_visitors_per_day,
    "top_hosts_per_month": visits.top_hosts_per_month,
    "shop_conversion": visits.shop_conversion,
    "top_urls": visits.top_urls,
    "dedup_visit_log": visits.dedup_visit_log,
    "bad_line_report": visits.bad_line_report,
    "approx_daily_visitors": visits.approx_daily_visitors,
    "preview_rows": visits.preview_rows,
    "rejection_summary": quality.rejection_summary,
    "late_line_report": arrivals.late_line_report,
    "checkout_funnel": arrivals.checkout_funnel,
    "visitor_retention": visitors.visitor_retention,
    "frequent_baskets": visitors.frequent_baskets,
    "visitor_segments": visitors.visitor_segments,
    "return_forecast": visitors.return_forecast,
    "purchase_sources": arrivals.purchase_sources,
    "account_statements": arrivals.account_statements,
    "shop_overlap": shops.shop_overlap,
    "sales_cube": shops.sales_cube,
    "unusual_purchases": shops.unusual_purchases,
    # tokens
    "word_count": words.word_count,
    "pair_token_count": words.pair_token_count,
    "top_words": words.top_words,
    "pair_top_tokens": words.pair_top_tokens,
    "render_word_counts": words.render_word_counts,
    "tokenize_lines": words.tokenize_lines,
    "split_fields": words.split_pair_fields,
    "normalized_word_count": words.normalized_word_count,
    "approx_distinct_tokens": words.approx_distinct_tokens,
    "approx_top_words": words.approx_top_words,
    "udf_tokenize": words.udf_tokenize,
    "fixed_phrases": words.fixed_phrases,
    # pairs and keyed integers
    "parse_pair_ints": pairs.parse_pair_ints,
    "secondary_sort": pairs.secondary_sort,
    "double_values": keyed.double_values,
    "multiples_of_three": keyed.multiples_of_three,
    "value_arithmetic": keyed.value_arithmetic,
    "floor_values": keyed.floor_values,
    "sum_by_key": keyed.sum_by_key_job,
    "narrow_sums": keyed.narrow_sums,
    "group_values_by_key": keyed.group_values_by_key,
    "value_list_parts": keyed.value_list_parts,
    "sort_by_key": keyed.sort_by_key,
    "top_n_per_key": keyed.top_n_per_key,
    "two_level_aggregate": keyed.two_level_aggregate_job,
    "udf_two_level_aggregate": keyed.udf_two_level_aggregate,
    "udf_scalar_double": keyed.udf_scalar_double,
    # scores and people
    "group_leaderboard": scores.group_leaderboard,
    "udf_group_top_n": scores.udf_group_top_n,
    "score_stats_per_name": scores.score_stats_per_name,
    "high_scores": people.high_scores,
    "sql_over_views": people.sql_over_views,
    "names_in_list": people.names_in_list,
    "semi_join_high_scorers": people.semi_join_high_scorers,
    "unmatched_scores": people.unmatched_scores,
    "name_suggestions": people.name_suggestions,
    "cogroup_people": people.cogroup_people,
    "people_list_parts": people.people_list_parts,
    "leaderboard_with_age": people.leaderboard_with_age,
    "age_band_scores": people.age_band_scores,
    "approx_score_quantiles": people.approx_score_quantiles,
    "database_enrich": people.database_enrich,
    "export_json": people.export_json,
    "per_partition_export": people.per_partition_export,
    "read_score_json": enrich.read_score_json,
    "parse_age_json": enrich.parse_age_json,
    "json_enrich": enrich.json_enrich,
    "reconcile_people": enrich.reconcile_people,
    "people_history": enrich.people_history,
    "load_delimited_table": enrich.load_delimited_table,
    "warehouse_enrich": enrich.warehouse_enrich,
    # streams, run until the available input is processed
    "streaming_daily_metrics": daily_metrics.streaming_daily_metrics,
    "streaming_word_count": word_count.streaming_word_count,
    "streaming_dedup_visits": dedup.streaming_dedup_visits,
    "streaming_json_enrich": json_enrich.streaming_json_enrich,
    "streaming_leaderboard": leaderboard.streaming_leaderboard,
    "streaming_visitor_summary": visitor_summary.streaming_visitor_summary,
    "streaming_visit_spells": in_order.streaming_visit_spells,
    "streaming_abandoned_carts": in_order.streaming_abandoned_carts,
}
