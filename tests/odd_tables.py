"""Small input tables covering edge cases. All pages, names and malformed content are synthetic test data."""

import json
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.schemas import TABLE_SCHEMAS

START = datetime(2024, 6, 30, 23, 30, tzinfo=UTC)
TRAILER = "Editors' Recommendations"
ABSENT = object()
TEXTS = [
    None,
    "",
    " ... ",
    "The the don't the",
    "The the don't the",
    "café_1 x²<br />the e\u0301clair 𝐚𝐛 ｚ 日本語 😀",
    ' "quoted", back\\slash \\" \\N ',
    "line\r\nbreak\rand\nmore\n",
    "\r\n",
    "#null\tNULL \u2028 \x85",
    '""',
    "w" * 5000 + " the",
]


def build_jsonld_script(**overrides):
    fields = {
        "articleSection": "news",
        "articleBody": "the body",
        "headline": "Head\nline",
        "datePublished": "2023-12-10T23:30:00-0500",
        "url": "https://a.example/canonical",
        "author": [{"name": "\xa0 A\nB\u2003"}, {"name": "C"}],
    }
    return json.dumps(
        {
            key: value
            for key, value in (fields | overrides).items()
            if value is not ABSENT
        }
    )


def jsonld_page(*scripts):
    return "".join(
        f"<SCRIPT id=x TYPE='application/ld+json'>{content}</SCRIPT>"
        for content in scripts
    )


def build_meta_page(
    body="<p id=MainContent>skip</p><p>the text</p>",
    created="2024-01-01T00:30:00+09:00",
    title="T&#10;1",
):
    return f'<meta property="og:title" content="{title}"><meta itemprop="dateCreated" content="{created}"/>{body}'


DATES = [
    "2024-03-05",
    "2024-03-05T10:00:00.000Z",
    "2024-03-05T10:00",
    "2024-02-30T00:00:00Z",
    "2024-02-29T23:59:59Z",
]
DATES += [
    "2024",
    "",
    "2024-03-05T25:00:00Z",
    "0000-01-01T00:00:00Z",
    "2024-03-05T10:00:00Z\n",
    "2024-3-5T10:00:00Z",
]
AUTHORS = [
    ABSENT,
    None,
    "",
    [],
    {},
    0,
    False,
    "[]",
    '[{"name":"A"}]',
    "A",
    ["A"],
    {"name": "A"},
    [{}],
    [None],
    [[]],
]
AUTHORS += [
    [{"name": None}],
    [{"name": 7}],
    [{"name": "7"}, 1],
    [{"name": ["A"]}],
    [{"org": {"name": "N"}}],
]
BODIES = [
    ABSENT,
    None,
    "",
    " ",
    "a});b});c",
    "});x",
    f"{TRAILER}x",
    f"a{TRAILER}b{TRAILER}c",
    f"a{TRAILER}b}});c",
]
BODIES += [f"😀 &amp; <p>\n{TRAILER}", f"{TRAILER}x{TRAILER}y", ["the", 1]]
SCRIPTS = [
    "",
    " ",
    "{bad",
    "[{}]",
    "{'h':'a'}",
    "null",
    "7",
    '"text"',
    "{}",
    '{"a":NaN}',
    '{"a":"raw\nbreak"}',
]
SCRIPTS += [
    build_jsonld_script() + suffix
    for suffix in (" \n", " x", "}", ",{}", ",{}]", "]", "{}", ",")
]
SCRIPTS += [
    build_jsonld_script()[:-1] + suffix
    for suffix in (',"headline":"last"}', ',"headline":null}', ',"author":null}', ",}")
]
SCRIPTS += [
    build_jsonld_script(articleSection=value)
    for value in (ABSENT, None, "News", "politics", ["news"], {"a": [1, 2]})
]
SCRIPTS += [
    build_jsonld_script(headline=ABSENT, url=ABSENT),
    build_jsonld_script(headline=None),
    build_jsonld_script(url=None),
    build_jsonld_script(headline=5),
]
SCRIPTS += [
    build_jsonld_script(articleSection="sports", datePublished="x"),
    f'{{"@graph":[{build_jsonld_script()}]}}',
]
SCRIPTS += [
    build_jsonld_script(datePublished=value) for value in (ABSENT, None, *DATES)
]
SCRIPTS += [build_jsonld_script(author=value) for value in AUTHORS] + [
    build_jsonld_script(articleBody=value) for value in BODIES
]
JSONLD_PAGES = [
    None,
    "",
    f"<!-- {jsonld_page(build_jsonld_script())} -->",
    jsonld_page("{}", build_jsonld_script()),
    *map(jsonld_page, SCRIPTS),
]
META_PAGES = [
    None,
    "",
    "<p>",
    build_meta_page("<script><p>x</p></script>"),
    *(build_meta_page(created=value) for value in DATES),
]
META_PAGES += [
    build_meta_page(
        "<p>nav</p><P ID='MainContent'>x</P><p>A</p><p> </p><p id=MainContent>y</p><p>&nbsp;B\u3000</p>"
    ),
    build_meta_page(
        '<div id="MainContent"><p>A</p></div><h1> a <i>b<!-- c --></h1><div class="x ad"> d<style>e</style>'
    ),
    build_meta_page(
        "<p id=MainContent><article><p><b>A<br><p>B </span> C</p></article>a &amp; b < c <p/>d"
    ),
    build_meta_page(
        f"<p id=MainContent></p><p>f({{}});</p><p>Hello <b>big</b> world</p><p>{TRAILER}</p>"
    ),
    build_meta_page('<p><a class="x ProPill-proPillLink" data-type=pro-button>'),
    build_meta_page(
        '<p><a class="ProPill-proPillLink" href><a data-type="pro-button" title="a>b" href=/x/>y'
    ),
    '<meta property="og:title"><meta name="author" content=""><meta itemprop="dateCreated">'
    + build_meta_page(),
]


def story(name):
    return f"https://a.example/{name}"


def build_anchors(urls):
    return "".join(
        f'<a class="x SiteMapArticleList-link" href="{url.replace("&", "&amp;")}">.</a>'
        for url in urls
    )


def build_fetch_rows(fetches):
    """Build table rows from ``(url, profile, minutes after START, status, html)``, duplicating every fifth row."""
    rows = []
    for fetch_id, (url, profile, minutes, status, html) in enumerate(fetches):
        fetched_at = START + timedelta(minutes=minutes)
        period = date(2024, 6, 1 + fetch_id % 3)
        outcome = (
            (None, 3, "timeout") if html is None else (status, 1 + fetch_id % 2, None)
        )
        rows.append(
            (
                fetch_id,
                url,
                url.split("/")[2],
                profile,
                period,
                fetched_at,
                fetched_at,
                *outcome,
                html,
            )
        )
    return rows + rows[::5]


def _build_article_pages():
    fetches = [
        (story(f"j{n}"), "jsonld", n, 200, html) for n, html in enumerate(JSONLD_PAGES)
    ]
    fetches += [
        (story(f"m{n}"), "meta", 55 + n, 200, html) for n, html in enumerate(META_PAGES)
    ]
    revisions = [
        (30, build_meta_page()),
        (10, build_meta_page(title="old")),
        (30, build_meta_page("<p id=MainContent><p>new")),
        (90, None),
    ]
    fetches += [
        (story("live?a&b"), "meta", minutes, 200, html) for minutes, html in revisions
    ]
    fetches += [
        (
            story("both"),
            "rss",
            0,
            200,
            jsonld_page(build_jsonld_script())
            + build_meta_page()
            + build_anchors([story("c0")]),
        )
    ]
    fetches += [
        (
            story(f"c{n}"),
            "meta",
            -1,
            200,
            build_anchors(map(story, ["c0", f"c{n + 1}"] * 2)),
        )
        for n in range(4)
    ]
    return build_fetch_rows(
        [*fetches, (story("gone"), "meta", 5, 404, "<h1>Gone</h1>")]
    )


def _build_index_pages():
    monthly_prefix = story("archive/articles/2024/")
    daily_prefix = "https://b.example/site-map/articles/2024/"
    edge_case_urls = [
        *map(story, ["both", "live?a&b", "live?a&b", "gone", "dead"]),
        "/relative",
        "",
    ]
    article_urls = [story(f"j{n}") for n in range(len(JSONLD_PAGES))]
    outside_anchor = build_anchors([story("outside")])
    return build_fetch_rows(
        [
            (
                monthly_prefix + "june",
                "jsonld",
                0,
                200,
                f'<main class="MonthPage"><a name=t>{build_anchors(edge_case_urls + article_urls)}',
            ),
            (
                monthly_prefix + "july",
                "jsonld",
                0,
                200,
                f'<main class="a MonthPage">{build_anchors(article_urls[40:])}</main>{outside_anchor}',
            ),
            (
                monthly_prefix + "july",
                "jsonld",
                -9,
                200,
                f'<main class="MonthPage"></main><main class="MonthPage">{outside_anchor}',
            ),
            (monthly_prefix + "july", "jsonld", 9, 200, None),
            (
                monthly_prefix + "august",
                "jsonld",
                0,
                200,
                f'<main class="MonthPageV2">{outside_anchor}</main>',
            ),
            (
                daily_prefix + "June/29/",
                "meta",
                0,
                200,
                build_anchors(edge_case_urls[:2]),
            ),
            (
                daily_prefix + "June/29/",
                "meta",
                0,
                200,
                build_anchors(edge_case_urls[1:] + [story(f"m{n}") for n in range(25)]),
            ),
            (daily_prefix + "June/30/", "meta", 0, 503, "busy"),
            (daily_prefix + "July/1/", "rss", 0, 200, build_anchors(edge_case_urls)),
            (daily_prefix + "July/2/", "meta", 0, 200, None),
            (daily_prefix + "May/1/", "meta", 10, 200, build_anchors(edge_case_urls)),
        ]
    )


def _build_http_replies():
    bodies = [
        b"",
        None,
        b"\xef\xbb\xbf\xef\xbb\xbf" + '<meta charset="iso-8859-1">é'.encode(),
        "\ufeffé😀".encode("utf-16le") + b"x",
        "\ufeffé\r\n".encode("utf-16be"),
        b'<META charset="Windows-1252">\x80\x81',
        b'<meta charset="ISO-8859-1">\x80\xe9',
        b'<meta charset="nope"><meta charset="iso-8859-1">\xe9\xf0\x9f\xed\xa0\x80',
        b" " * 1024 + b'<meta charset="iso-8859-1">\xe9',
    ]
    replies = [(story(n), 1, 200, None, body) for n, body in enumerate(bodies)]
    replies += [
        (story("third"), 1, None, "connection", None),
        (story("third"), 3, 404, None, b"gone"),
    ]
    replies += [
        (story("down"), 3, None, "connection", None),
        (story("down"), 4, 200, None, b"late"),
    ]
    replies += [(story("mute"), 3, None, None, None), (story("z"), 4, 200, None, b"")]
    return [*replies, (story(0), 2, 503, None, b"x")]


def _build_site_replies():
    monthly_prefix = story("archive/articles/2024/")
    daily_prefix = "https://b.example/site-map/articles/2024/"
    cyrillic_page = (
        '<META content="text/html; charset=KOI8-R" http-equiv=Content-Type>'
        + build_meta_page(title="Новости")
    )
    bodies_by_url = {
        monthly_prefix + "june": b"<main class=MonthPage></main>",
        monthly_prefix
        + "august": (
            f"\ufeff<main class=MonthPage>{build_anchors(map(story, ['both', 'é', 'dead']))}".encode(
                "utf-16be"
            )
        ),
        daily_prefix
        + "June/30/": (
            build_anchors(
                [
                    *map(story, ["dead", "gone", "both", "both", "j0", "m0", "silent"]),
                    "/x",
                ]
            ).encode()
        ),
        daily_prefix + "July/2/": None,
        story("dead"): (cyrillic_page + jsonld_page("{bad")).encode("koi8-r"),
        story("é"): jsonld_page(build_jsonld_script(url=story("é"))).encode(),
        story("both"): (
            jsonld_page(build_jsonld_script(headline="Recorded"))
            + build_meta_page(title="Recorded")
        ).encode(),
        story("j0"): b"",
    }
    replies = [
        (url, 1 + n % 3, 200, None, body)
        for n, (url, body) in enumerate(bodies_by_url.items())
    ]
    return [
        *replies,
        (story("gone"), 1, 500, None, build_meta_page().encode()),
        (story("m0"), 4, 200, None, b"<p>late"),
    ]


def _build_stored_articles():
    dates = [
        "2023/12/31",
        "2024/01/01",
        "2024/03/01",
        "2024/02/30",
        "No date found",
        None,
        "2024-01-01",
    ]
    metadata = [
        ("A", "The title", "news", story("canonical")),
        ("A", "The\ntitle", "politics", story("live?a&b")),
        (" a", None, "News", story("m1")),
        ("No author found", "unseen", "Business Article", story("x")),
        ("", "", None, ""),
        None,
        ("B", "café_1", "news", None),
        ("B", "x²", "politics", story("live?a&b")),
        (None, "", "news", story("x")),
    ]
    return [
        (
            n,
            ("jsonld", "meta")[n % 2],
            START + timedelta(days=60 * (n % 4) - 60),
            dates[n % 7],
            metadata[n % 9],
            text,
        )
        for n, text in enumerate([*TEXTS, "more"] * 4)
    ]


def _build_dense_matrices():
    rng = np.random.default_rng(1)
    shapes = [
        (3, 3, 2),
        (2, 3, 4),
        (3, 3, 3),
        (2, 2, 2),
        (0, 2, 2),
        (2, -1, 2),
        (2, 520, 3),
        (1, 1, 300),
    ]
    pairs = [(pair_id, *shape) for pair_id, shape in enumerate(shapes)]
    rows = [
        (pair_id, side, i, vals)
        for pair_id, n_rows, n_inner, n_cols in (*pairs[:2], *pairs[6:])
        for side, shape in (("a", (n_rows, n_inner)), ("b", (n_inner, n_cols)))
        for i, vals in enumerate(rng.integers(0, 10, shape).tolist())
    ]
    rows += [(2, "a", 0, [1, None, 2]), (2, "a", 1, None), (2, "a", 2, [0, 1, 2, 3])]
    rows += [(2, "a", 2**40, [1]), (2, "a", -1, [2])]
    rows += [
        (2, "b", 0, []),
        (2, "b", 1, [4, 5]),
        (2, "b", 3, [None, 6, 7, 8]),
        (2, "c", 0, [1]),
        (5, "a", 0, [1]),
    ]
    return pairs, rows + rows[:2] + [(9, "a", 0, [2]), (9, "b", 0, [-3])]


def _build_sparse_and_tall_matrices():
    rng = np.random.default_rng(2)
    indices = [0, 1, 2, 3, 4, 5, 6, 7, -5, 2**40]
    values = [*range(-2, 10), None]
    entries = [
        (
            side,
            int(rng.choice(indices)),
            int(rng.choice([0, 0, 0, *indices])),
            values[rng.integers(len(values))],
        )
        for side in "abc"
        for _ in range(50)
    ]
    invalid_vectors = [
        None,
        [1.0],
        [None] + [1.0] * 15,
        [float("nan")] * 16,
        [float("inf")] * 16,
    ]
    tall_rows = list(zip(indices[1:6], invalid_vectors)) + [
        (j, rng.normal(size=16).tolist()) for j in (0, *indices[6:], 99)
    ]
    return entries + entries[:3] + [("a", 77, 78, 0), ("a", 79, 80, None)], tall_rows


def write_tables(data_dir, **tables):
    """Write every input table as Parquet. Tables not passed in are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir):
    pairs, dense_rows = _build_dense_matrices()
    entries, tall_rows = _build_sparse_and_tall_matrices()
    splits = ("train", "test", "odd/name-1")
    labels = (1, 0, 1, None, -1)
    reviews = [
        (split, text, labels[n % 5])
        for k, split in enumerate(splits)
        for n, text in enumerate(TEXTS[k * 4 :])
    ]
    return write_tables(
        data_dir,
        sites=[
            ("a.example", "jsonld", date(2024, 5, 31), date(2024, 8, 1)),
            ("b.example", "meta", date(2024, 6, 29), date(2024, 7, 3)),
            ("leap.example", "meta", date(2024, 2, 28), date(2024, 3, 11)),
            ("backwards.example", "jsonld", date(2024, 3, 9), date(2024, 3, 2)),
            ("other.example", "rss", date(2024, 1, 1), date(2024, 1, 2)),
        ],
        index_pages=_build_index_pages(),
        article_pages=_build_article_pages(),
        http_replies=_build_http_replies(),
        site_replies=_build_site_replies(),
        stored_articles=_build_stored_articles(),
        reviews=[
            (n, *review)
            for n, review in enumerate(
                [*reviews, ("test", None, 1), ("test", "novel", 0)]
            )
        ],
        matrix_pairs=pairs,
        dense_rows=dense_rows,
        sparse_entries=entries,
        tall_rows=tall_rows,
        documents=[
            (n, text, ("en", None, "fr")[n % 3]) for n, text in enumerate(TEXTS)
        ],
        pages=[
            (n, None, html and f"<nav>{build_anchors(['/a', '/a'])}<a></nav>{html}")
            for n, html in enumerate(META_PAGES)
        ],
    )
