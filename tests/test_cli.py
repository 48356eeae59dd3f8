"""End-to-end tests that chain CLI commands over the sample tables as a user would."""

import shlex
import shutil

import pytest

from feedloom import cli
from tests.helpers import query, tweet


@pytest.fixture
def feedloom(spark, workspace, tiny_data_dir, tmp_path):
    """Return a function that runs a CLI command in the test workspace and collects any result rows."""
    (tmp_path / "messages").mkdir()
    shutil.copyfile(
        f"{tiny_data_dir}/tweet_messages.parquet",
        tmp_path / "messages" / "first.parquet",
    )
    placeholders = {
        "here": f"--workspace {workspace.root} --database {workspace.database}",
        "feed": f"--feed {tmp_path}/messages --drain",
        "keywords": f"--keywords {tiny_data_dir}/term_lists.parquet",
        "names": f"--names {tiny_data_dir}/term_lists.parquet",
        "edits": f"--edits {tiny_data_dir}/label_edits.parquet",
        "tweets": f"{tiny_data_dir}/tweets.parquet",
        "data": tiny_data_dir,
        "tmp": tmp_path,
    }

    def run_command(line):
        result_df = cli.execute(
            spark.newSession(), cli.parse_args(shlex.split(line.format(**placeholders)))
        )
        return None if result_df is None else result_df.collect()

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.parse_args([command.name, "--help"])
    assert command.summary.split()[0] in capsys.readouterr().out


def test_list_plans_prints_descriptions(feedloom, capsys):
    feedloom("list-plans")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["word_count"].startswith("How often each word")


def test_main_prints_result_and_exits_with_message_on_missing_table(
    workspace, tiny_data_dir, capsys
):
    cli.main(["plan", "source_value_counts", tiny_data_dir])
    assert "position" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no table trending_hashtags"):
        cli.main(
            [
                "top-hashtags",
                "--workspace",
                workspace.root,
                "--database",
                workspace.database,
            ]
        )


@pytest.mark.parametrize(
    "line",
    [
        "dump-unique-tweets {here} {feed}",
        "collect {here} {feed} --replay --budget 10",
        "extract-articles --pages {data}/news_pages.parquet",
        "ingest-backlog {here} {feed} --batch-limit 1",
        "count-hashtags {here} {feed} --approximate",
        "store-links {here} {feed}",
        "user-graph {here} --messages {tmp}/messages",
        "load-checked {here} --tweets {tweets}",
        "summarize-rules --tweets {tweets}",
        "evaluate-labels --tweets {tweets} {edits}",
        "crawl-frontier --pages {data}/news_pages.parquet --site-rules {data}/site_rules.parquet",
    ],
    ids=lambda line: line.split()[0],
)
def test_standalone_command_returns_rows(feedloom, line):
    assert feedloom(line)


def test_scoring_resumes_after_model_cycle(feedloom):
    metrics = feedloom("cycle {here} {feed} {edits} --budget 100")
    assert len(feedloom("score-tweets {here} {feed}")) == sum(
        row.value for row in metrics if row.step == "score"
    )


def test_trains_ner_model_and_writes_entities_to_jdbc(spark, feedloom, jdbc_url):
    feedloom("train-names {here} --annotated {data}/tagged_tweets.parquet")
    entities = feedloom("tag-names {here} {feed} --jdbc-url " + jdbc_url)
    assert spark.read.jdbc(jdbc_url, "tweet_names").count() == len(entities) > 0


def test_model_option_loads_external_model(feedloom, monkeypatch):
    def create_stub_model():
        return lambda texts: [[{"ner": "GPE", "word": "Rome"}] for _ in texts]

    monkeypatch.setattr(cli, "made_up_model", create_stub_model, raising=False)
    tagged = feedloom("tag-with-model {here} {feed} --model feedloom.cli:made_up_model")
    assert tagged and all(row.entities for row in tagged)
    assert sorted(
        feedloom("repair-tags {here} --model feedloom.cli:made_up_model")
    ) == sorted(tagged)


def test_ingests_json_files_and_quarantines_malformed_lines(feedloom, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "tweets.json").write_text(tweet("1") + "\nmade-up damage")
    assert [
        row.id_str
        for row in feedloom("dump-tweets {here} --feed json:{tmp}/files --drain")
    ] == ["1"]
    assert [row.payload for row in feedloom("rejected {here}")] == ["made-up damage"]


def test_builds_medallion_layers_and_publishes_hashtag_counts_to_jdbc(
    spark, feedloom, jdbc_url
):
    bronze = feedloom("dump-tweets {here} {feed}")
    assert (
        len(feedloom("dump-tweets {here} {feed} --folder {tmp}/copy"))
        == len(bronze)
        > 0
    )
    assert sum(
        day.n_rows for day in feedloom("compact {tmp}/copy {tmp}/by_day")
    ) == len(bronze)
    silver = feedloom("silver {here} {names} --drain")
    gold = feedloom("gold {here} --drain")
    assert (
        sum(row.n_messages for row in gold)
        == len(silver)
        == len(feedloom("tag-entities {here} {feed} {names}"))
    )
    counts = dict(feedloom("count-hashtags {here} --bronze --drain"))
    assert all(
        counts[tag] == count for _, tag, count in feedloom("top-hashtags {here}")
    )
    assert dict(feedloom("sql 'SELECT * FROM trending_hashtags' {here}")) == counts
    feedloom("publish-table trending_hashtags {here} --jdbc-url " + jdbc_url)
    assert dict(spark.read.jdbc(jdbc_url, "trending_hashtags").collect()) == counts


def test_incremental_publish_appends_only_new_rows(
    spark, workspace, feedloom, jdbc_url
):
    for n_rows in (2, 5, 5):
        workspace.save_table(spark.range(n_rows), "scores", "replace")
        feedloom("publish-table scores {here} --new-by id --jdbc-url " + jdbc_url)
    assert sorted(row.id for row in spark.read.jdbc(jdbc_url, "scores").collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_trains_classifier_on_routed_topics_and_scores_tweets(workspace, feedloom):
    feedloom("route {here} {feed} {keywords}")
    collected = feedloom(
        "collect {here} --drain --run-id 1 --budget 60 --feed "
        + workspace.path("topics/tweets")
    )
    assert len(collected) == 60
    assert [(row.version, row.n_rows) for row in feedloom("versions {here}")] == [
        (1, 60)
    ]
    prepared = feedloom("prepare {here} {keywords} --version 1")
    assert len(feedloom("export {here} {edits} --version 1")) == sum(
        row["count"] for row in prepared
    )
    feedloom("train-classifier {here} --version 1")
    scored = feedloom("score-tweets {here} {feed} --version 1")
    assert {
        row.total for row in feedloom("dashboard {here}") if row.listing == "all"
    } == {len(scored)}


def test_builds_annotation_page_from_uploaded_tweets(feedloom):
    feedloom("upload {tweets} {here}")
    tweets = feedloom("download {tmp}/copy {here}")
    feedloom("start-annotation {here} --tweets {tmp}/copy")
    feedloom("merge-edits {here} {edits}")
    assert feedloom("annotation-page {here} --page -1")[-1].text_id == len(tweets)


def test_trains_and_applies_topic_model_on_fetched_pages(workspace, feedloom):
    published = feedloom(
        "publish-news {here} --pages {data}/news_pages.parquet --site-rules {data}/site_rules.parquet"
    )
    feed_args = f" --drain --feed {workspace.path('topics/news_data')}"
    assert len(feedloom("dump-news {here}" + feed_args)) == len(published)
    assert (
        len(
            feedloom(
                "topics train {here} --lexicon {data}/lexicon.parquet --topics 3 --iterations 2"
            )
        )
        == 30
    )
    assert len(
        feedloom("topics predict {here} --lexicon {data}/lexicon.parquet" + feed_args)
    ) == len(published)


def test_trains_sentiment_model_from_csv_and_scores_stream(
    feedloom, tiny_data_dir, tmp_path
):
    lines = query(tiny_data_dir, "SELECT line FROM sentiment_lines")
    (tmp_path / "labelled.csv").write_text(
        "\n".join(line for (line,) in lines), encoding="utf-8"
    )
    feedloom("train-sentiment {tmp}/labelled.csv {here} --features words")
    assert {
        row.prediction
        for row in feedloom("score-sentiment {here} {feed} --features words")
    } == {"0", "4"}


def test_converts_xml_dump_and_computes_column_statistics(feedloom, tmp_path):
    (tmp_path / "Votes.xml").write_text(
        '<votes>\n<row Id="1" />\n<row Id="5" />\n</votes>'
    )
    assert feedloom("convert-dump {tmp}/Votes.xml {here}") == [("votes", "_Id", 2, 2)]
    assert feedloom("sql 'SELECT sum(_Id) FROM votes' {here}") == [(6,)]
    assert feedloom("analyze votes _Id {here}") == [("_Id", 2, 0, 1, 5, 2)]


def test_builds_interaction_network_from_xml_and_overwrites_on_rerun(
    feedloom, tmp_path
):
    question_template = '<row Id="1" PostTypeId="1" OwnerUserId="{}" />\n'
    (tmp_path / "Posts.xml").write_text(
        question_template.format(7) + question_template.format(8)
    )
    for user_id in (5, 6):
        (tmp_path / "Comments.xml").write_text(
            f'<row Id="2" PostId="1" UserId="{user_id}" CreationDate="soon" />'
        )
        assert feedloom("interaction-network {tmp}/*.xml {here}") == [
            ("comment_to_question", 2, user_id, 7, None)
        ]
