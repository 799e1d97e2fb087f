"""Tests for crawling and remote scoring. Transports, hosts and token are fake; no port is opened."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
from datetime import date
from email.message import Message
from pathlib import Path

import pytest
from reelwire.news.crawler import FetchLog, HttpFetcher, outcome
from reelwire.news.remote_scoring import (
    JsonEndpoint,
    ModelClient,
    RemoteScorer,
    score_articles_remotely,
)
from reelwire.news.scoring import score_text
from reelwire.sources.files import Folder
from reelwire.sources.http import Request, Response, network_transport
from tests.support.frames import assert_rows_equal, create_df, collect_rows

DAY, NEXT_DAY = date(2024, 4, 8), date(2024, 4, 9)


class TaskLog:
    """File-backed log that Spark tasks append to and tests read on the driver."""

    def __init__(self, path: Path):
        self._path = path
        path.touch()

    def note(self, line: str) -> None:
        with self._path.open("a") as file:
            file.write(line + "\n")

    def lines(self) -> list[str]:
        return sorted(self._path.read_text().splitlines())


@pytest.fixture
def journal(tmp_path):
    return TaskLog(tmp_path / "journal")


def site(task_log: TaskLog, pages: dict[str, str | None]) -> HttpFetcher:
    def transport(request: Request) -> Response:
        assert request.headers["User-Agent"] and request.timeout == 15
        task_log.note(request.url)
        if "down" in request.url:
            raise TimeoutError("timed out")
        return (
            Response(200, pages[request.url])
            if request.url in pages
            else Response(404, "Sorry")
        )

    return HttpFetcher(transport)


def create_urls_df(spark, *urls):
    return create_df(spark, "url string", *zip(urls))


def test_failures_are_logged_with_their_cause(spark, tmp_path, journal):
    log = FetchLog(spark, tmp_path / "log", site(journal, {"a": "<p>", "empty": None}))
    assert (
        log.fetch(create_urls_df(spark, "a", "a", "empty", "gone", "down", None), DAY)
        == 4
    )
    expected = [
        ("a", "ok", 200, "<p>", None),
        ("empty", "ok", 200, None, None),
        ("gone", "http_error", 404, None, None),
        ("down", "transport_error", None, None, "TimeoutError: timed out"),
    ]
    assert_rows_equal(
        log.read().select("url", outcome(), "status", "html", "error"), expected
    )


def test_logged_urls_are_refetched_only_on_retry_or_new_run(spark, tmp_path, journal):
    log = FetchLog(spark, tmp_path / "log", site(journal, {"a": "1", "b": "2"}))
    log.fetch(create_urls_df(spark, "a", "down"), DAY)
    log.fetch(create_urls_df(spark, "a", "down", "b"), DAY)
    log.fetch(create_urls_df(spark, "a", "down"), DAY, retry_failed=True)
    log.fetch(create_urls_df(spark, "b"), NEXT_DAY)
    assert journal.lines() == ["a", "b", "b", "down", "down"]
    logged_rows = sorted(collect_rows(log.read().select("fetch_id", "url")))
    assert logged_rows[2:] == [(3, "b"), (4, "down"), (5, "b")]


def test_interrupted_fetch_loses_only_the_current_batch(spark, tmp_path, journal):
    fetcher, batches = site(journal, {}), []

    def fail_on_third_batch(requests):
        batches.append(requests)
        if len(batches) == 3:
            raise OSError("stopped")
        return fetcher(requests)

    urls_df = create_urls_df(spark, *"abcdefg")
    with pytest.raises(OSError):
        FetchLog(spark, tmp_path / "log", fail_on_third_batch).fetch(
            urls_df, DAY, urls_per_commit=2
        )
    log = FetchLog(spark, tmp_path / "log", fetcher)
    assert log.fetch(urls_df, DAY) == 3
    assert journal.lines() == list("abcdefg")
    assert log.read().select("fetch_id").distinct().count() == 7


@pytest.mark.parametrize("status", [200, 503])
@pytest.mark.parametrize(
    ("charset", "content"), [("latin-1", b"\xe9"), ("no-such", b"\xc3\xa9")]
)
def test_network_transport_sends_and_decodes(monkeypatch, status, charset, content):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (
            "https://a.example/%C3%89+&%20?q=%41",
            15,
        )
        assert request.get_header("User-agent")
        headers = Message()
        headers["Content-Type"] = f"text/html; charset={charset}"
        if status >= 400:
            raise urllib.error.HTTPError(
                request.full_url, status, "", headers, io.BytesIO(content)
            )
        return urllib.response.addinfourl(
            io.BytesIO(content), headers, request.full_url, status
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert network_transport(Request("https://a.example/É+& ?q=%41")) == Response(
        status, "é"
    )


def test_network_transport_rejects_file_urls():
    with pytest.raises(ValueError, match="not an HTTP URL"):
        network_transport(Request("file:///some/local/file"))


def model(task_log: TaskLog, refuses: str = "") -> ModelClient:
    def transport(request: Request) -> Response:
        assert request.headers["Authorization"] == "made-up"
        texts = json.loads(request.body)["texts"]
        if refuses in texts:
            return Response(422, "")
        for text in texts:
            task_log.note(text)
        return Response(200, json.dumps({"scores": [len(text) / 10 for text in texts]}))

    return ModelClient(
        JsonEndpoint("https://model.example/", transport, {"Authorization": "made-up"})
    )


def test_remote_scoring_reports_failures_and_retries_only_failed_texts(
    spark, tmp_path, journal
):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, "bad"), (4, " "), (5, None), (6, "bb")]
    articles_df = create_df(spark, "article_id long, text string", *rows)
    rejecting_scorer = RemoteScorer(
        model(journal, refuses="bad"), tmp_path / "answers", tasks=1
    )
    ok_rows = [
        (1, "scored", 0.1, None),
        (2, "scored", 0.1, None),
        (6, "scored", 0.2, None),
    ]
    ok_rows += [(4, "blank", 0.5, None), (5, "blank", 0.5, None)]
    failed_row = (3, "failed", None, "TextsRefused('HTTP 422')")
    assert_rows_equal(
        score_articles_remotely(articles_df, rejecting_scorer), [*ok_rows, failed_row]
    )
    with pytest.raises(Exception, match="not within"):
        score_text(articles_df, rejecting_scorer).collect()

    healthy_scorer = RemoteScorer(model(journal), tmp_path / "answers")
    assert_rows_equal(
        score_articles_remotely(articles_df, healthy_scorer),
        [*ok_rows, (3, "scored", 0.3, None)],
    )
    assert (
        score_text(articles_df, healthy_scorer).filter("sentiment_score < 0.5").count()
        == 5
    )
    assert journal.lines() == ["a", "bad", "bb"]


def test_interrupted_scoring_loses_at_most_one_batch(
    spark, tmp_path, journal, monkeypatch
):
    articles_df = create_df(
        spark, "article_id long, text string", *enumerate("abcdefghij")
    )
    scorer = RemoteScorer(
        model(journal), tmp_path / "answers", tasks=2, texts_per_commit=3
    )
    original_rename = Folder.rename

    def fail_on_third_commit(folder, old, new):
        if new.endswith("3"):
            raise OSError("power cut")
        original_rename(folder, old, new)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "rename", fail_on_third_commit)
        score_articles_remotely(articles_df, scorer)
    assert (
        score_articles_remotely(articles_df, scorer)
        .filter("outcome = 'scored'")
        .count()
        == 10
    )
    assert len(journal.lines()) == 10 + 3


def test_model_client_retries_requests_and_validates_responses():
    def score_with_responses(*responses):
        queue = list(responses)
        endpoint = JsonEndpoint("https://model.example/", lambda _: queue.pop(0))
        return ModelClient(endpoint, backoff_seconds=0).ask(["a", "b"])

    unavailable = Response(503, "")
    incomplete = Response(200, '{"scores": [0.5]}')
    results = score_with_responses(
        unavailable, incomplete, Response(200, '{"scores": [1, 7]}')
    )
    assert results == [(1.0, None), (None, "score 7 is not within [0, 1]")]
    assert (
        score_with_responses(unavailable, unavailable, unavailable)
        == [(None, "ConnectionError('HTTP 503')")] * 2
    )
