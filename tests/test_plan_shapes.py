"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from postlytics.plans import (
    dataset,
    entities,
    evaluation,
    files,
    labeling,
    models,
    store,
    text,
    trends,
)
from postlytics.session import session_settings


@pytest.fixture
def physical_plan(spark, tiny_dir, capsys):
    def explain(plan_fn) -> str:
        df = plan_fn(spark, tiny_dir)
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hash|range|Single)", plan))


def test_entity_counts_prunes_nested_columns_and_shuffles_partial_counts_once(
    physical_plan,
):
    plan = physical_plan(entities.entity_counts)
    assert count_shuffles(plan) == 1
    assert "partial_count" in plan
    assert "urls:array<struct<expanded_url:string>>" in plan
    assert "full_text" not in plan


def test_filters_do_not_repeat_cleaning_or_parsing(physical_plan):
    assert physical_plan(text.frequent_terms).count("lower(") == 1
    assert physical_plan(files.dump_texts).count("from_json(") == 1


def test_top_k_limit_is_applied_before_shuffle(physical_plan):
    assert "TakeOrderedAndProject" in physical_plan(entities.top_entities)
    assert re.search(
        "WindowGroupLimit.*Partial", physical_plan(trends.daily_top_hashtags)
    )


def test_phase_filter_is_pushed_down_to_scan(physical_plan):
    assert "EqualTo(phase,test)" in physical_plan(evaluation.confusion_matrix)


def test_vocabulary_lookups_add_no_shuffle(physical_plan):
    assert count_shuffles(physical_plan(dataset.encode_labeled_posts)) == 0
    assert count_shuffles(physical_plan(dataset.embed_tokens)) == 0
    assert count_shuffles(physical_plan(models.attention_pool)) == 1


def test_vocab_coverage_counts_tokens_without_collecting_or_sorting(physical_plan):
    plan = physical_plan(dataset.vocab_coverage)
    assert not re.search(
        "ObjectHashAggregate|Sort", plan[: plan.index("BroadcastHashJoin")]
    )
    assert (count_shuffles(plan), plan.count("split(")) == (3, 1)


def test_padding_reuses_batching_shuffle(physical_plan):
    assert count_shuffles(physical_plan(dataset.padded_scoring_batches)) == 1


def test_scoring_evaluates_python_udf_once(physical_plan):
    plan = physical_plan(models.score_sequences)
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("score("),
        count_shuffles(plan),
    ) == (1, 1, 1)


def test_attention_by_word_tokenizes_and_scores_each_post_once(physical_plan):
    plan = physical_plan(models.attention_by_word)
    assert (plan.count("ArrowEvalPython"), plan.count("regexp_extract_all(")) == (1, 1)


def test_label_post_join_reuses_existing_partitioning(physical_plan):
    assert count_shuffles(physical_plan(trends.sentiment_by_hashtag)) == 3


def test_prompt_texts_are_aggregated_after_last_shuffle(physical_plan):
    plan = physical_plan(labeling.build_label_prompts)
    assert plan.rindex("collect_list") < plan.index("Exchange")


def test_prompt_join_does_not_reshuffle_posts(physical_plan):
    def execute_prompt_plan(spark, data_dir):
        prompts_df = labeling.build_label_prompts(spark, data_dir)
        prompts_df.collect()
        return prompts_df

    plan = physical_plan(execute_prompt_plan).partition("== Initial Plan ==")[0]
    # Posts and requested IDs are each shuffled by ID, then texts are shuffled by batch.
    assert count_shuffles(plan) == 3


def test_page_rank_does_not_shuffle_scores_between_aggregation_and_propagation(
    spark, physical_plan
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(trends.hashtag_rank)
    iterations = plan.count("Window [sum(sent")
    last_sum_offset = plan.index("partial_sum(received")
    # Three exchanges per iteration: scores, sets and memberships (shuffled once, then reused).
    assert count_shuffles(plan[last_sum_offset:]) == 3 * iterations


def test_schema_profiling_stays_in_the_jvm(physical_plan):
    plan = physical_plan(store.dump_schema_profile)
    assert not re.search("Python|Arrow", plan)
    assert plan.count("parseJson") == 1


def test_limit_merges_per_partition_results_in_two_stages(physical_plan):
    plan = physical_plan(text.limit_posts)
    assert re.search("TakeOrderedAndProject.*hashpartitioning", plan, re.DOTALL)


def test_post_gaps_share_one_shuffle_per_time_bucket(physical_plan):
    assert (
        physical_plan(trends.account_activity).count("Exchange hashpartitioning") <= 9
    )
