"""A small test dataset of edge-case rows.

All data is synthetic, including the deliberately corrupt archives and malformed pages.
"""

import io
import random
import warnings
import zipfile
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelwire import schemas
from reelwire.queries.defaults import COMPARED_TITLE, TARGET_TITLE
from reelwire.sources.inputs import SCHEMAS

ALL_SCHEMAS = SCHEMAS | {"movies": schemas.MOVIES}
FIRST_ID = 2**40
RUN_DATES = [date(2024, 2, 28), date(2024, 3, 1)]
NOON = datetime(2023, 12, 1, 12, tzinfo=timezone.utc)
TICKERS = ["Acme & Co", "Acme", "Élan", "ART", "Silent"]
HEADLINES = [
    "Up",
    " Up\u3000",
    "up",
    "Two  words",
    "",
    " \t",
    None,
    "No Title",
    "Stored",
    "\U0001f600",
]
TEXTS = [
    "Record profit",
    " Record\xa0\x1f profit\n",
    "Did not win",
    "",
    "\u2003",
    None,
    "\u200b",
]
TEXTS += ["\U0001f600" * 199 + suffix for suffix in ("ab", "ac", "bc")]


def make_zip_archive(
    *members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def _make_users(rng: random.Random) -> list[tuple]:
    ages = [None, -1, 19, 20, 22, 23, 25, 26, 35, 36, 45, 46, 2**31 - 1]
    occupations = [
        "clerk",
        "clerk",
        "clerk",
        "Clerk",
        "clerk ",
        "NA",
        "pâtissier",
        None,
    ]
    users = [
        (FIRST_ID + n, rng.choice(ages), "F", rng.choice(occupations), "00123")
        for n in range(1, 110)
    ]
    return [
        (FIRST_ID, 25, "M", "clerk", "T8H1N"),
        *users,
        (-5, None, None, "ageless", None),
    ]


def _make_movies(rng: random.Random) -> list[tuple]:
    titles = [
        TARGET_TITLE,
        TARGET_TITLE,
        COMPARED_TITLE,
        "Café Orlunth (1993)",
        "Echo",
        "echo",
    ]
    titles += ["Echo ", '"A|B" story', "Flat", None, "", "Ω", "Rare", "Unrated"]
    genre_flags = [0, 0, 0, 0, 1, 1, 2, None]
    return [
        (
            FIRST_ID + n,
            title,
            "1995",
            None,
            None,
            *rng.choices(genre_flags[: 6 + n % 3], k=19),
        )
        for n, title in enumerate(titles)
    ]


def _make_ratings(rng: random.Random) -> list[tuple]:
    """Generate ratings with known correlations between titles.

    Some titles use the user's base rating, one is negatively correlated with it, one is constant
    across users, and the rest are random.
    """
    edge_timestamps = [
        None,
        -(2**62),
        1609459199,
        1612137599,
        1612137600,
        1672531200,
        1696118400,
        2**62,
    ]
    rows = []
    for user in range(120):
        base_rating = rng.randint(1, 5)
        correlated_ratings = {
            0: base_rating,
            1: base_rating,
            4: base_rating,
            5: base_rating,
            6: 6 - base_rating,
        }
        for movie in [*range(13), 99]:
            if rng.random() < {0: 1.0, 1: 0.2, 3: 0.55, 7: 0.5, 12: 0.02}.get(
                movie, 0.8
            ):
                random_ratings = rng.choices(
                    [None, -1, 1, 2, 3, 4, 4, 5, 5, 6], k=rng.choice([1, 1, 3])
                )
                for rating in (
                    [3, 3, 4]
                    if movie == 8
                    else (
                        [correlated_ratings[movie]]
                        if movie in correlated_ratings
                        else random_ratings
                    )
                ):
                    timestamp = rng.choice(
                        [
                            *edge_timestamps,
                            *rng.sample(range(1609459200, 1704067200), 20),
                        ]
                    )
                    rows += [(FIRST_ID + user, FIRST_ID + movie, rating, timestamp)]
    return rows + [(FIRST_ID, FIRST_ID + 2, 5, 1650000000)] * (len(rows) // 2)


def _encode_delimited(rows: list[tuple], separator: str, line_terminator: str) -> bytes:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if separator in text else text

    return line_terminator.join(
        separator.join(map(format_field, row)) for row in rows
    ).encode("latin-1", "replace")


def _make_archives(
    users: list[tuple], ratings: list[tuple], movies: list[tuple]
) -> list[tuple]:
    edge_case_users = (
        b'\n\n7|+30|"M"|"a ""b"" | c"|\r\n|||| \n7|"31"|""|x"y\x85|\rz\n1|2|3|4\n1|2|3|4|5|6\n'
        b"n/a|1|F|x|1\n8|2147483648|F|x|1\n9223372036854775808|1|F|x|1\n9| 1|F|x|1\n9|1.0|F|x|1\n"
        b'9|1|F|"open|1\n9|1|F|"x"y|1\n \n9|-|F|x|1\n'
    )
    edge_case_ratings = f"\t{FIRST_ID}\t5\t\n1\t\t\t\n1\t2\n".encode()
    uncompressed_zip = make_zip_archive(
        ("export/u.user", b"1|2|F|x|1"), ("last", b"intact"), method=zipfile.ZIP_STORED
    )
    contents = [
        make_zip_archive(
            ("export/", b""),
            ("export/u.user", _encode_delimited(users, "|", "\r\n")),
            ("export/u.data", _encode_delimited(ratings[::2], "\t", "\n") + b"\n"),
            ("export/u.item", _encode_delimited(movies[4:5], "|", "\n")),
        ),
        make_zip_archive(
            ("export/u.data", b"replaced by the next member"),
            ("export/u.data", _encode_delimited(ratings[1::2], "\t", "\r\n")),
            ("export/u.item", _encode_delimited(movies, "|", "\n")),
            ("export/u.user", b""),
        ),
        make_zip_archive(
            ("export/u.user", edge_case_users),
            ("export/u.data", edge_case_ratings),
            ("../é", b"\x00\xff"),
        ),
        make_zip_archive(("only a folder/", b"")),
        uncompressed_zip.replace(b"intact", b"broken"),
        uncompressed_zip[:-30],
        b"",
    ]
    return [(f"part {n}.zip", NOON, content) for n, content in enumerate(contents)]


def _make_sources() -> list[tuple]:
    return [
        (
            9,
            "Finder",
            "search",
            "https://Find.example/?q={}&again={}",
            "https://find.example",
        ),
        (
            4,
            "Mirror",
            "search",
            "https://Find.example/?q={}&again={}",
            "https://mirror.example",
        ),
        (2, "Feed", "feed", "https://feed.example/{}", "ignored"),
        (3, "Never fetched", "feed", "https://quiet.example/", ""),
        (1, "Other", "radio", "https://feed.example/{}", ""),
    ]


def _make_article_page(rng: random.Random, body: str) -> str:
    title = rng.choice([*HEADLINES, "R&amp;D", *[f"Story {n}" for n in range(20)]])
    head = "" if title is None else f"<TITLE>{title}</TITLE>"
    first, second = (rng.choice(TEXTS) or "" for _ in range(2))
    inner_html = rng.choice(
        [f"<p>{first}<p>{second}", f"<div><p>{first}</p></div><p></p>", ""]
    )
    return f"{head}<p>byline</p><{body}>{inner_html}" + rng.choice(
        [f"</{body.split()[0]}><p>end", ""]
    )


def _make_fetches(rng: random.Random) -> list[tuple]:
    def make_search_result() -> str:
        link = rng.choice(
            ["<a>", "", *[f'<b><a href="/{n}?a&amp;b">' for n in (0, 0, 0, 1, 2, 3, 4)]]
        )
        return f'<h3 class="big title">{link}</h3>'

    def make_feed_card() -> str:
        href = rng.choice(
            ["", *[f' href="https://feed.example/{n}?a&b"' for n in range(9)]]
        )
        name = rng.choice(["ACME &amp; CO", "acme", "<i>é</i>LAN", "Quarter", "Other"])
        heading = rng.choice(["", *[f'<h2 class="post-card-title"> {name} </h2>'] * 4])
        return f'<a class="post-card-image-link"{href}></a>{heading}'

    def make_page(url: str) -> str:
        if "q=" in url:
            return "".join(
                make_search_result() for _ in range(rng.choice([0, 4, 7, 7]))
            )
        if url.endswith("{}"):
            over_limit_card = '<a class=post-card-image-link href=x></a><h2 class="post-card-title">Silent'
            return "".join(make_feed_card() for _ in range(55)) + over_limit_card
        default_class = "post-content" if "feed" in url else "article-body"
        return _make_article_page(
            rng,
            f"div class='{rng.choice([*[default_class] * 5, 'post-content', 'x'])}'",
        )

    search_terms = [ticker.replace(" ", "+") for ticker in TICKERS[:-1]]
    urls = ["https://feed.example/{}"] * 2 + ["no scheme", "ftp://Host:21#part"]
    urls += [f"https://Find.example/?q={term}&again={term}" for term in search_terms]
    urls += [
        f"https://{site}.example/{n}?a&b"
        for site in ("find", "mirror", "feed")
        for n in range(8)
    ]
    requests = [
        (run_date, url)
        for run_date in RUN_DATES
        for url in urls
        for _ in range(rng.choice([1, 2, 3]))
    ]
    rows = []
    for fetch_id, (run_date, url) in enumerate(requests, FIRST_ID):
        status = rng.choice([200, 200, 200, 200, 399, 204, 400, None])
        html = None if status in (204, None) else make_page(url)
        rows.append(
            (fetch_id, run_date, url, NOON, status, None if status else "timeout", html)
        )
    return [
        *rows,
        (1, date(2024, 1, 1), "https://down.example/", NOON, None, "timeout", None),
    ]


def _articles(rng: random.Random) -> list[tuple]:
    def make_article(article_id: int, title: str | None, url: str | None) -> tuple:
        ticker = rng.choice([*TICKERS[:2], None])
        return (
            article_id,
            rng.choice(RUN_DATES),
            NOON,
            ticker,
            1,
            title,
            rng.choice(TEXTS),
            url,
        )

    rows = [
        make_article(n, rng.choice(HEADLINES), rng.choice([None, "", f"u{n}"]))
        for n in range(-3, 200)
    ]
    chained_rows = [
        make_article(1000 + n, f"Chain {n // 2}", f"chain/{(n + 1) // 2}")
        for n in range(24)
    ]
    return rows + chained_rows + rows[:10] + [rows[20]] * 100


def _make_scores(rng: random.Random) -> list[tuple]:
    return [
        (
            FIRST_ID + 3 * n,
            rng.choice([*TICKERS[:3], "Delisted"]),
            (
                "Stored"
                if n == 7
                else f"{rng.choice(['ACME & co', 'élan', 'Smart', 'None'])} {n}"
            ),
            rng.choice([*TEXTS, "about Acme"]),
            rng.choice([None, "u"]),
            rng.choice([None, 0.5, rng.random(), rng.random()]),
            rng.choice([None, *[NOON + timedelta(hours=rng.randrange(0, 480, 6))] * 5]),
        )
        for n in rng.sample(range(80), 80)
    ]


def _make_batches(rng: random.Random) -> list[tuple]:
    def make_record() -> dict | None:
        fields = {"title": rng.choice(HEADLINES), "text": rng.choice(TEXTS), "url": "u"}
        return rng.choice([None, dict.fromkeys(fields), *[fields] * 4])

    batches = [None, [], *[[make_record() for _ in range(6)] for _ in range(10)]]
    return [
        (n, rng.choice(RUN_DATES), rng.choice(TICKERS[:2]), 1, batch)
        for n, batch in enumerate(batches)
    ]


def build(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    users = _make_users(rng)
    ratings = _make_ratings(rng)
    movies = _make_movies(rng)
    return {
        "users": users,
        "ratings": ratings,
        "movies": movies,
        "dataset_archives": _make_archives(users, ratings, movies),
        "tickers": [(ticker, 10 - 3 * n) for n, ticker in enumerate(TICKERS)],
        "news_sources": _make_sources(),
        "page_fetches": _make_fetches(rng),
        "pages": [
            (0, None, None),
            *[(n, "u", _make_article_page(rng, "article")) for n in range(1, 9)],
        ],
        "scrape_batches": _make_batches(rng),
        "articles": _articles(rng),
        "article_labels": [(n, rng.random() < 0.5) for n in range(100, 250)],
        "sentiment_scores": _make_scores(rng),
    }


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    arrow_schema = to_arrow_schema(ALL_SCHEMAS[table])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet; those missing from ``tables`` are empty."""
    for name in ALL_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
