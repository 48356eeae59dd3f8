"""Tests for plans with no SQL equivalent, checked against Python reference implementations or error bounds."""

import html
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from feedloom.jobs.qa_dump import POST_ATTRIBUTES, POSTS_FILE
from feedloom.operators.entities import NAME_LISTS
from feedloom.plans import (
    classifier,
    datasets,
    entities,
    ingest,
    labels,
    qa,
    similarity,
    skew,
    tables,
    text,
    trends,
)
from tests import brute_force
from tests.helpers import assert_rows, collect_by_key, query, create_text_df


@pytest.fixture(scope="module")
def tweet_texts(data_dir):
    return dict(query(data_dir, "SELECT row_id, text FROM tweets"))


@pytest.fixture(scope="module")
def xml_records(data_dir):
    lines = query(
        data_dir, "SELECT line_id, file_name, line FROM qa_lines ORDER BY line_id"
    )
    return [
        (line_id, file, record)
        for line_id, file, line in lines
        if (record := brute_force.parse_xml_record(line)) is not None
    ]


def try_cast(value, data_type):
    try:
        return {"bigint": int, "timestamp": datetime.fromisoformat}.get(
            data_type, lambda x: x
        )(value)
    except (TypeError, ValueError):
        return None


def test_posts_from_xml(spark, data_dir, xml_records):
    posts = [
        (
            line_id,
            *[
                try_cast(record.get(name), data_type)
                for name, data_type in POST_ATTRIBUTES.items()
            ],
        )
        for line_id, file, record in xml_records
        if file == POSTS_FILE
    ]
    assert_rows(qa.qa_posts_from_xml(spark, data_dir), posts)


def test_top_answered(spark, data_dir, xml_records):
    posts = [
        record
        for _, file, record in xml_records
        if file == POSTS_FILE and record.get("AnswerCount")
    ]
    top_posts = enumerate(
        sorted(posts, key=lambda post: -int(post["AnswerCount"]))[:5], start=1
    )
    expected = [
        (rank, int(post["Id"]), int(post["AnswerCount"]), post.get("Body"))
        for rank, post in top_posts
    ]
    assert_rows(qa.qa_top_answered(spark, data_dir), expected)


def test_dump_to_tables(spark, data_dir, xml_records):
    row_counts = Counter(file for _, file, _ in xml_records)
    non_empty_counts = Counter()
    for _, file, record in xml_records:
        non_empty_counts.update(
            {(file, name): int(value != "") for name, value in record.items()}
        )
    expected = [
        (file[:-4].lower(), f"_{name}", row_counts[file], count)
        for (file, name), count in non_empty_counts.items()
    ]
    assert_rows(qa.qa_dump_to_tables(spark, data_dir), expected)


def test_masked_names(spark, data_dir, tweet_texts):
    names = [
        name
        for (name,) in query(
            data_dir, "SELECT term FROM term_lists WHERE list_name = 'PERSON'"
        )
    ]
    expected = {
        row_id: brute_force.mask(tweet, names) if tweet else (tweet, 0)
        for row_id, tweet in tweet_texts.items()
    }
    assert (
        collect_by_key(
            entities.mask_person_names(spark, data_dir), "row_id", "masked", "n_masked"
        )
        == expected
    )


def test_linkify_tweets(spark, data_dir, tweet_texts):
    expected = {
        row_id: tweet and brute_force.linkify(tweet)
        for row_id, tweet in tweet_texts.items()
    }
    assert (
        collect_by_key(text.linkify_tweets(spark, data_dir), "row_id", "html")
        == expected
    )


def test_dashboard(spark, data_dir, tweet_texts):
    scores = query(
        data_dir,
        f"SELECT row_id, prob_ai FROM ({labels.MAJORITY_LABELS_SQL}) ORDER BY row_id",
    )
    expected = [
        (
            name,
            position,
            row_id,
            score,
            tweet_texts[row_id] and brute_force.linkify(tweet_texts[row_id]),
            len(listing),
        )
        for name, listing in {
            "all": scores,
            "ai": [row for row in scores if row[1] > 0.5],
        }.items()
        for position, (row_id, score) in enumerate(listing[50:100], start=51)
    ]
    assert_rows(classifier.ai_tweets_dashboard(spark, data_dir), expected)


def test_sentence_split_preserves_document_text(spark, data_dir):
    sentences_by_doc = collect_by_key(
        text.sentence_split(spark, data_dir), "doc_id", "sentences"
    )
    for doc_id, document in query(
        data_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    ):
        assert "".join("".join(sentences_by_doc[doc_id]).split()) == "".join(
            document.split()
        )
        assert not any(
            re.search("[a-z]{5}[.!?] [A-Z]", sentence)
            for sentence in sentences_by_doc[doc_id]
        )


def test_noun_phrases_are_counted_over_all_tweets(spark, tmp_path):
    texts = ["The cat saw a dog", "a dog, A DOG and New York", None, "the cat"]
    create_text_df(spark, texts).write.parquet(f"{tmp_path}/tweets.parquet")
    expected = [(1, "a dog", 3), (2, "the cat", 2), (3, "new york", 1)]
    assert_rows(entities.top_noun_phrases(spark, str(tmp_path)), expected)


def test_entity_spans(spark, data_dir, tweet_texts):
    terms_sql = f"SELECT list_name, list(term) FROM term_lists WHERE list_name IN {NAME_LISTS} GROUP BY 1"
    terms_by_type = dict(query(data_dir, terms_sql))
    expected = [
        (row_id, *span)
        for row_id, tweet in tweet_texts.items()
        for span in brute_force.spans(tweet or "", terms_by_type)
    ]
    assert_rows(entities.entity_spans(spark, data_dir), expected)


def test_interaction_network(spark, data_dir, xml_records):
    records_by_file = defaultdict(dict)
    for _, file, record in xml_records:
        if "Id" in record:
            records_by_file[file].setdefault(record["Id"], record)
    posts, expected = records_by_file["Posts.xml"], []
    answers = [post for post in posts.values() if post.get("PostTypeId") == "2"]
    interactions = [("answer", answer, "ParentId", "OwnerUserId") for answer in answers]
    interactions += [
        ("comment", comment, "PostId", "UserId")
        for comment in records_by_file["Comments.xml"].values()
    ]
    for source_type, record, post_field, user_field in interactions:
        post = posts.get(record.get(post_field), {})
        target_type = {"1": "question", "2": "answer"}.get(
            post.get("PostTypeId"), source_type
        )
        ids = [
            try_cast(value, "bigint")
            for value in (record["Id"], record.get(user_field), post.get("OwnerUserId"))
        ]
        if target_type != source_type and None not in ids:
            expected.append(
                (
                    f"{source_type}_to_{target_type}",
                    *ids,
                    try_cast(record.get("CreationDate"), "timestamp"),
                )
            )
    assert_rows(qa.qa_interaction_network(spark, data_dir), expected)


def test_approximate_trending_hashtags_are_within_error_bounds(
    spark, data_dir, tweet_texts
):
    tokens = re.split(
        "[ \n]", " ".join(filter(None, tweet_texts.values())).replace("\r", "")
    )
    counts = Counter(token for token in tokens if "#" in token)
    estimates = collect_by_key(
        trends.trending_hashtags_approx(spark, data_dir), "hashtag", "estimate", "total"
    )
    assert estimates.keys() >= {
        tag for tag, count in counts.items() if count >= 0.01 * counts.total()
    }
    for tag, (estimate, total) in estimates.items():
        assert (
            total == counts.total()
            and counts[tag] >= 0.005 * total
            and abs(estimate - counts[tag]) <= 0.002 * total
        )


def test_similar_tweets(spark, data_dir):
    entries = query(data_dir, "SELECT word, vector FROM lexicon")
    lexicon = {word: vector for word, vector in entries if any(vector or [])}
    vectors = {}
    for row_id, tweet in query(
        data_dir, f"SELECT row_id, text FROM ({datasets.DEDUPLICATED_TWEETS_SQL})"
    ):
        if word_vectors := [
            lexicon[word]
            for word in re.findall("[a-z]+", tweet.lower())
            if word in lexicon
        ]:
            vectors[row_id] = np.mean(word_vectors, axis=0)
    neighbours = similarity.similar_tweets_approx(spark, data_dir).collect()
    assert brute_force.neighbour_precision(neighbours, vectors, 10) >= 0.9


def test_stream_preview(spark, data_dir):
    expected = query(
        data_dir, f"{ingest.BRONZE_TWEETS_SQL} ORDER BY message_id LIMIT 50"
    )
    assert_rows(ingest.stream_preview(spark, data_dir).drop("batch_id"), expected)


def test_redeliveries_within_ten_minutes_are_dropped(spark, data_dir):
    arrival_times = defaultdict(list)
    for id_str, epoch_seconds in query(
        data_dir, f"SELECT id_str, epoch(received_at) FROM ({ingest.FLAT_MESSAGES_SQL})"
    ):
        arrival_times[id_str].append(epoch_seconds)
    output_counts = collect_by_key(
        ingest.stream_dedup_ids(spark, data_dir), "id_str", "times_kept"
    )
    assert output_counts.keys() == arrival_times.keys()
    assert all(
        output_counts[tweet_id] <= (len(times) if max(times) - min(times) >= 600 else 1)
        for tweet_id, times in arrival_times.items()
    )


def test_backlog_is_split_into_at_least_three_batches(spark, data_dir):
    counts_sql = f"SELECT count(*), (SELECT count(*) FROM ({ingest.FLAT_MESSAGES_SQL})) FROM tweet_messages"
    (progress,) = ingest.stream_progress_log(spark, data_dir).collect()
    assert [(progress.input_rows, progress.tweet_rows)] == query(data_dir, counts_sql)
    assert (
        progress.input_rows / progress.n_batches
        <= progress.largest_batch
        < progress.input_rows / 3 + 1
    )


def test_compaction_leaves_one_file_per_small_daily_partition(spark, data_dir):
    expected_sql = f"SELECT coalesce(day::VARCHAR, 'unknown'), count(*), 1, count(*) FROM ({text.EVENT_TIMES_SQL}) GROUP BY 1"
    assert_rows(tables.lake_compaction(spark, data_dir), query(data_dir, expected_sql))


def test_table_statistics(spark, data_dir):
    statistics = tables.table_statistics(spark, data_dir).collect()
    assert len(statistics) == 7
    for column, *exact_stats, approx_distinct in statistics:
        aggregates_sql = f"count(*), count(*) - count({column}), min({column}), max({column}), count(DISTINCT {column})"
        ((*expected_stats, n_distinct),) = query(
            data_dir, f"SELECT {aggregates_sql} FROM qa_posts"
        )
        assert exact_stats == expected_stats and approx_distinct == pytest.approx(
            n_distinct, rel=0.2, abs=2
        )


def test_largest_partition_has_at_least_as_many_rows_as_hottest_key(spark, data_dir):
    max_key_rows = dict(
        query(
            data_dir,
            f"SELECT key_name, greatest(max_rows, n_nulls) FROM ({skew.KEY_SKEW_SQL})",
        )
    )
    max_partition_rows = collect_by_key(
        skew.shuffle_balance_report(spark, data_dir), "key_name", "max_rows"
    )
    assert max_partition_rows.keys() == max_key_rows.keys() and all(
        max_partition_rows[name] >= max_key_rows[name] for name in max_key_rows
    )
