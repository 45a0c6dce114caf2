"""Small raw test tables, defined as flat rows. All accounts, links and channels are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from recgraph import Study
from tests.support import jan

SITE = "https://www.video.example"
EXAMPLE_STUDY = Study(start=jan(3), end=jan(4), window_days=3, anchor="A")


def make_example_tables() -> dict[str, list[tuple]]:
    """Return tables for three channels over four days, small enough to verify results by hand."""
    return {
        "video_snippets": [
            ("a1", "2019-12-01T08:00:00.000Z", "A", "10"),
            ("a2", "2019-12-02T08:00:00.000Z", "A", "10"),
            ("b1", "2019-12-03T08:00:00.000Z", "B", "25"),
            ("c1", "2019-12-04T08:00:00.000Z", "C", "25"),
            ("odd", "2019-12-05T08:00:00.000Z", "B", "99"),
            ("gone",),
        ],
        "video_categories": [("10", "Music"), ("25", "News"), ("NULL", "Null Value")],
        "related_videos": [
            (jan(2), "a1", "b1", 1),
            (jan(3), "a1", "b1", 1),
            (jan(3), "a1", "a2", 2),
            (jan(3), "a1", "gone", 3),
            (jan(3), "a1", "odd", 4),
            (jan(3), "a1", "unfetched", 5),
            (jan(4), "b1", "a1", 1),
            (jan(4), "b1", "c1", 2),
        ],
        "resolved_urls": [
            ("t1", f"{SITE}/watch?v=a1"),
            ("t2", f"{SITE}/watch?t=9&v=a2#x"),
            ("t3", f"{SITE}/watch?v=b1"),
            ("t4", f"{SITE}/watch?v=c1"),
            ("t5", "https://m.video.example/watch?v=b1"),
            ("t6", "not a url"),
            ("t7", f"{SITE}/watch?v=gone"),
            ("t8", f"{SITE}/watch?v=odd"),
        ],
        "url_shares": [
            ("u1", "t1", jan(1)),
            ("u1", "t2", jan(1)),
            ("u1", "t3", jan(3)),
            ("u2", "t1", jan(2)),
            ("u2", "t1", jan(3)),
            ("u2", "t8", jan(2)),
            *(("u3", link, jan(4)) for link in ("t4", "t5", "t6", "t7", "unresolved")),
            ("u4", "t1", jan(3)),
        ],
        "channel_classifications": [
            (jan(3), "A", "A", "IDENTITY"),
            (jan(3), "B", "A", "OPPOSITION"),
            (jan(4), "C", "A", "KINSHIP"),
            (jan(4), "B", "A", "UNDECIDED"),
            (jan(4), "A", "B", "KINSHIP"),
        ],
        "channel_stats": [
            (jan(2), "A", 3_000_000_000, 10, 5, 0),
            (jan(3), "A", 3_000_000_030, 12, 5, 1),
            (jan(4), "A", 3_000_000_020, None, 6, 1),
            (jan(1), "B", 100, 7, 2, 4),
            (jan(4), "B", 160, 6, 3, 9),
            (jan(4), "C", 50, 1, 1, 0),
        ],
    }


# Deliberately malformed IDs that expose comparison, sorting and quoting bugs.
EDGE_CASE_IDS = ["", " ", "c1 ", "C1", "NULL", 'a,"b"\n\\', "é", "￮", "\U0001f600"]

URL_TEMPLATES = [
    *[SITE + "/watch?v={}"] * 12,
    SITE + ":443/other?t=1&v={}&v=v1#x",
    SITE + "/embed/{}",
    SITE + "/embed/{}?v=",
    SITE + "/watch?v={}&q=a b",
    "https://WWW.Video.example/watch?v={}",
    "https://m.video.example/embed/{}",
    "https://vid.example/{}?t=1",
    "https://news.example/{}",
    "www.video.example/watch?v={}",
    "",
]

PUBLISH_TIMES = [
    *(f"2019-{month:02d}-18T23:59:59.000Z" for month in range(1, 13)),
    "2019-02-30T10:00:00.000Z",
    "2019-03-01T24:00:00.000Z",
    "2019-03-01T10:00:00.000Z\n",
    "",
]


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random tables for the default study with nulls, duplicates, late data and skew."""
    rng = random.Random(seed)
    study = Study()
    channels = [f"c{n}" for n in range(24)] + [study.anchor, *EDGE_CASE_IDS]
    videos = [f"v{n}" for n in range(120)] + EDGE_CASE_IDS
    users = [f"{n}" for n in range(80)] + EDGE_CASE_IDS
    links = [f"l{n}" for n in range(200)] + EDGE_CASE_IDS
    all_days = study.period.extend_back(70).days() + [study.end + timedelta(days=1)]
    crawl_days = all_days[68:76] + all_days[130:138:2] + all_days[-10:]

    def sample_skewed(values: list) -> object:
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def sample_arrival_time(day: date) -> datetime:
        delay_days = rng.choice([0, 0, 0, 0, 1, 2, 70])
        return datetime.combine(day, time(rng.choice([0, 2, 23]))) + timedelta(
            days=delay_days
        )

    def sample_skewed_arrival_time() -> datetime:
        return sample_arrival_time(sample_skewed(all_days))

    def add_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = [
            tuple(
                v if isinstance(v, datetime) or rng.random() > 0.03 else None
                for v in row
            )
            for row in rows
        ]
        rows += rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def make_snippet_row(video: str) -> tuple:
        category = rng.choice(["1", "2", "3", "4"] * 4 + [None, "unknown"])
        fields = rng.choice(PUBLISH_TIMES), rng.choice(channels), category
        return (
            video,
            *fields,
            rng.choice("xy"),
            "",
            sample_arrival_time(rng.choice(all_days)),
        )

    def make_stats_row(channel: str, day_index: int, day: date) -> tuple:
        baseline_views = 5_000_000_000 + 100 * day_index + rng.randrange(50)
        views = rng.choices([baseline_views, baseline_views + 2000, 0], [30, 1, 1])[0]
        return (
            day,
            channel,
            views,
            rng.randrange(-1, 50),
            day_index // 9,
            0,
            sample_arrival_time(day),
        )

    posts = [
        (sample_skewed(users), sample_skewed(links), rng.choice(all_days))
        for _ in range(2500)
    ]
    coordinated_posts = [(rng.choice(links), rng.choice(all_days)) for _ in range(14)]
    posts += [
        (f"ring{n}", *post)
        for n in range(5)
        for post in rng.sample(coordinated_posts, 12)
    ]
    labels = ["KINSHIP", "OPPOSITION"] * 3 + [
        "IDENTITY",
        "UNRELATED",
        "kinship",
        " KINSHIP",
        "",
    ]
    return {
        "video_categories": [
            ("1", ' Talk, "live"\r\n'),
            ("2", ""),
            ("3", "Café"),
            ("4", "Café"),
            ("NULL", "Null Value"),
        ],
        "video_snippets": add_nulls_and_duplicates(
            [make_snippet_row(v) for v in videos[:-12] + rng.sample(videos[1:], 20)]
        )
        + [("v118",)],
        "related_videos": add_nulls_and_duplicates(
            [
                (
                    day,
                    sample_skewed(videos[:40]),
                    sample_skewed(videos),
                    rng.randrange(-1, 40),
                    sample_arrival_time(day),
                )
                for day in rng.choices(crawl_days, k=1200)
            ]
        ),
        "resolved_urls": add_nulls_and_duplicates(
            [
                (
                    link,
                    rng.choice(URL_TEMPLATES).format(rng.choice(videos)),
                    sample_skewed_arrival_time(),
                )
                for link in links[:-3] + rng.sample(links, 60)
            ]
        )
        + [(links[0], f"{SITE}/watch?v=v1", sample_arrival_time(study.start))],
        "url_shares": add_nulls_and_duplicates(
            [(*post, sample_arrival_time(post[-1])) for post in posts]
        ),
        "channel_classifications": add_nulls_and_duplicates(
            [
                (day, rng.choice(channels[8:]), anchor, rng.choice(labels))
                for day in rng.choices(crawl_days, k=400)
                for anchor in (study.anchor, rng.choice(EDGE_CASE_IDS))
            ]
        ),
        "channel_stats": add_nulls_and_duplicates(
            [
                make_stats_row(channel, day_index, day)
                for channel in channels[::2]
                for day_index, day in enumerate(all_days)
                for _ in range(rng.choices([0, 1, 2], [2, 16, 1])[0])
            ]
        )
        + [(study.start, "c1")],
    }
