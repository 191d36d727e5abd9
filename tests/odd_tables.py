"""Edge-case rows for every landing table: nulls, ties, duplicates, hot keys and malformed data.

All data is synthetic, including the deliberately corrupted JSON and CSV.
"""

import csv
import io
import json
from random import Random

from shelftalk.schemas import PRODUCTS_RAW, REVIEWS_RAW
from tests.builders import (
    START,
    at,
    entry,
    landed,
    live_comment,
    post,
    product,
    review,
    comment_thread,
)

NAN = float("nan")
START_EPOCH_SECONDS = START.timestamp()

SKUS = [str(number) for number in range(1, 25)]
EDGE_CASE_SKUS = [None, "", "0", "nan", "007", "7.0", " 7", "99"]
CATEGORY_PATHS = [
    *(
        f"Shop, Home, {name}"
        for name in ("Lamps", "Lamps, Small", "Sofas", "Sofas", "Ö", "")
    ),
    *("Shop, Cameras, Drones, Kites", "Shop, Home", ", Home", "Shop", "", None),
]
WORDS = [
    "good",
    "Bad",
    "lamp",
    "ÉTÉ",
    "größer",
    "箱",
    "42",
    "acme",
    "Zeta",
    "e\u0301",
    "👍",
    "so-so",
]
PADDING = [
    "",
    "",
    "",
    " ",
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\xa0",
    "\u3000 ",
    "\x1c",
    '"',
    "\\",
    ",",
]
USER_NAMES = [
    *(f"user{number}" for number in range(25)),
    " USER1 ",
    "Éva",
    "N/A",
    " NULL",
    " ",
    None,
]
AUTHORS = [
    *(f"author{number}" for number in range(12)),
    "Author1",
    "",
    "[deleted]",
    None,
]
COMMUNITIES = ["Lamps", "Lamps", "Sofas", "lamps", "Kites", "Émail"]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-03-03T23:30:00-05:00",
        "2023-12-31T20:00:00-0800",
        "2024-01-01T01:00:00+09:30",
    ),
    *("2024-02-29", " 2024-03-03 10:00:00 ", "2024-03-03T10:00", "2024-03-03T10:00Z"),
    *(
        "2024-03-03T10:00:00.123456789",
        "1969-12-31T23:59:59.5",
        "2024-03-03T10:00:00+01",
    ),
    *(
        "2023-02-29",
        "2024-13-01",
        "2024-03-03T24:00:00",
        "2024-03-03T10:00:60",
        "2024",
        "10:00:00",
    ),
    *(
        "2024-3-3",
        "2024-03-03T",
        "2024-03-03\n",
        "\t2024-03-03",
        "2024-03-03T10:00:00 UTC",
    ),
    *("03/03/2024", "now", "", None),
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"products": [',
    "null",
    "[1]",
    '"a"',
    "{}",
    "{} {}",
    "{}]",
]


def _random_text(rng: Random, max_words: int = 8) -> str | None:
    if rng.random() < 0.08:
        return None
    body = " ".join(rng.choices(WORDS, k=rng.randint(0, max_words)))
    return rng.choice(PADDING) + body + rng.choice(PADDING)


def _random_sku(rng: Random) -> str | None:
    return rng.choice(["1000003"] * 12 + SKUS + EDGE_CASE_SKUS)


def _random_timestamp(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    days = rng.choice([0, 0, 0, 1, 28, 29, 30, 30, 31, 60, 200, 400])
    return at(days=days, seconds=rng.choice([0, 0, 1, 86399])).strftime(
        "%Y-%m-%dT%H:%M:%S"
    )


def _random_review(rng: Random) -> dict:
    return review(
        rng.randint(-5, 2500) if rng.random() < 0.97 else None,
        _random_sku(rng),
        review_title=_random_text(rng, 2),
        review_comment=rng.choice(
            [_random_text(rng), _random_text(rng), _random_text(rng), "Same again "]
        ),
        review_rating=rng.choice(
            [1, 2, 3, 4, 5] * 6 + [4.7, 0.5, -1.5, 10, 3e9, NAN, None]
        ),
        reviewer_name=rng.choice(["bot"] * 12 + USER_NAMES),
        submission_time=_random_timestamp(rng),
    )


def _random_reviews(rng: Random) -> list[dict]:
    rows = [_random_review(rng) for _ in range(600)]
    for original in rng.choices(rows, k=80):
        column = rng.choice(REVIEWS_RAW.names[1:])
        rows += [original, {**original, column: _random_review(rng)[column]}]
    return rows


def _random_product(rng: Random, sku: str | None) -> dict:
    return product(
        sku,
        name=_random_text(rng, 3),
        customer_review_average=rng.choice([3.5, 4.0, 4.8, 0.0, NAN, None]),
        customer_review_count=rng.choice([1, 7, 300, 0, None]),
        regular_price=rng.choice([9.99, 9.99, 20.0, 35.5, 1e5, 0.0, -1.0, NAN, None]),
        category_path=rng.choice(CATEGORY_PATHS),
        url=rng.choice(
            [f"shop.example/{sku}"] * 5 + ["shop.example/1", "lamp", "", None]
        ),
    )


def _random_csv_content(rng: Random, dataset: str) -> str:
    columns = (REVIEWS_RAW if dataset == "reviews" else PRODUCTS_RAW).names
    numeric_edge_cases = [
        "12.0",
        "+3",
        "-4",
        "1e2",
        ".5",
        "5.",
        " 4",
        "4d",
        "NaN",
        "five",
        "9" * 20,
    ]
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, lineterminator="\n", quoting=rng.choice([0, 0, csv.QUOTE_ALL])
    )
    writer.writerow(columns)
    for _ in range(rng.choice([0, 30, 40])):
        row = (
            _random_review(rng)
            if dataset == "reviews"
            else _random_product(rng, _random_sku(rng))
        )
        fields = [
            rng.choice(numeric_edge_cases) if rng.random() < 0.1 else row[column]
            for column in columns
        ]
        writer.writerow(
            rng.choice([fields] * 8 + [fields[:4], [*fields, ""], [*fields, "x"], []])
        )
    return buffer.getvalue()


def _random_item(rng: Random, source: str, request_key: str):
    if source == "products":
        categories = [
            {"id": name, "name": name} for name in ("grp100", "lamps", "home", "other")
        ]
        categories += [
            {"id": 7, "name": "A, B"},
            {"name": ""},
            {"id": "home", "name": None},
            None,
        ]
        item = {
            "sku": rng.choice([rng.randint(0, 40), _random_sku(rng)]),
            "name": _random_text(rng, 3),
            "customerReviewAverage": rng.choice([4, 4.5, None, "high"]),
            "customerReviewCount": rng.choice([1, 2, 3, 12.0, 0, -1, None, "many"]),
            "regularPrice": rng.choice([9.99, 1e21, "see basket", None]),
            "categoryPath": rng.choice([rng.choices(categories, k=4)] * 6 + [[], None]),
            "url": rng.choice(["shop.example/1", "", None]),
        }
    else:
        reviewer = {"name": rng.choice(USER_NAMES)}
        reviewer_variants = [
            reviewer,
            reviewer,
            [reviewer, {}],
            [{}, reviewer],
            [],
            {},
            "Bo",
            ["Bo"],
            None,
        ]
        item = {
            "id": rng.choice([rng.randint(1, 3000)] * 9 + [None, "pending"]),
            "sku": rng.choice([request_key, request_key, request_key, 5, None]),
            "title": _random_text(rng, 2),
            "comment": _random_text(rng),
            "rating": rng.choice([1, 5, 4.5, "unrated", None]),
            "reviewer": rng.choice(reviewer_variants),
            "submissionTime": _random_timestamp(rng),
        }
    partial_item = {
        field: value for field, value in item.items() if rng.random() < 0.95
    }
    return rng.choice([partial_item] * 30 + [None, 5])


def _random_responses(rng: Random, source: str, request_keys: list[str]) -> list[dict]:
    responses = []
    for key in request_keys:
        n_pages = rng.randint(1, 5)
        for page in [*range(1, n_pages + 2), *rng.choices(range(-1, n_pages + 3), k=3)]:
            payload = {
                "total": rng.choice([20, 20, 0, None, "lots"]),
                "totalPages": rng.choice(
                    [n_pages] * 12 + [n_pages + 1, 0, None, "some"]
                ),
                source: [
                    _random_item(rng, source, key)
                    for _ in range(rng.choice([0, 3, 6, 6]))
                ],
            }
            base_response = {
                "status": rng.choice([200, 200, None, 399, 600]),
                "body": json.dumps(payload),
            }
            faults = [
                {"status": rng.choice([400, 429, 599])},
                {"error": rng.choice(["connection", "timeout", "Timeout", ""])},
                {"body": rng.choice(MALFORMED_BODIES)},
                {
                    "body": rng.choice(
                        [base_response["body"] + " x", json.dumps({source: {}})]
                    )
                },
            ]
            if rng.random() < 0.93:
                fault = rng.choice([{}] * 20 + faults)
                responses.append(
                    {"request_key": key, "page": page, **base_response, **fault}
                )
    rng.shuffle(responses)
    return landed(
        *responses, {"request_key": "never answered", "page": 1, "error": "timeout"}
    )


def _random_snapshots(rng: Random, post_id: str) -> list[dict]:
    static_fields = {
        "created_utc": START_EPOCH_SECONDS + rng.choice([0, 0, 1.5, 86400, 40 * 86400])
    }
    static_fields |= {
        "subreddit": rng.choice(COMMUNITIES),
        "author": rng.choice(AUTHORS),
    }
    texts = [
        _random_text(rng, 70),
        "see\xa0shop.example/2\nshop.example/2, shop.example/3",
        "",
        None,
    ]
    rows = []
    for quarter_hour in rng.sample(
        range(200), 60 if post_id == "p0" else rng.randint(1, 3)
    ):
        snapshot_fields = {
            "title": _random_text(rng, 15),
            "url": rng.choice(["shop.example/1", "shop.example/2", "", None]),
            "score": rng.choice([3, 3, 3, -1, None]),
            "num_comments": rng.choice([4, 4, 4, 4, 0, None]),
            "selftext": rng.choice(texts[:1] * 5 + texts),
            "hot_rank": rng.choice([1, 2, None]),
        }
        overrides = rng.choice(
            [{}] * 12
            + [{"subreddit": "Kites"}, {"created_utc": START_EPOCH_SECONDS - 9}]
        )
        rows.append(
            post(
                post_id,
                quarter_hour / 4,
                **{**static_fields, **snapshot_fields, **overrides},
            )
        )
    return rows + rng.choices(rows, k=1)


def _random_thread(rng: Random, post_id: str, hour: int) -> dict:
    entries = [
        entry(
            rng.choice([f"{post_id}c{index}"] * 12 + [None]),
            kind=rng.choice(["comment"] * 8 + ["more", None]),
            tree_path=rng.choice(
                [rng.choices([0, 2, 10], k=rng.randint(1, 3))] * 15 + [[], None]
            ),
            author=rng.choice(AUTHORS),
            body=_random_text(rng, 50),
            score=rng.choice([5, -2, None]),
            created_utc=rng.choice(
                [START_EPOCH_SECONDS + rng.randint(0, 4) * 43200] * 9 + [-0.5, None]
            ),
        )
        for index in range(rng.choice([0, 3, 25, 25]))
    ]
    thread = comment_thread(post_id, *entries, *rng.choice([[], [], [None]]), hour=hour)
    return rng.choice([thread] * 12 + [{**thread, "comments": None}])


def _random_feed(rng: Random) -> list[dict]:
    post_ids = [
        rng.choice(["p0", "p0", "p1", "p2", "p3", "unknown"]) for _ in range(250)
    ]
    rows = []
    for index, post_id in enumerate(post_ids):
        recent_comment_ids = [f"c{i}" for i in range(index) if post_ids[i] == post_id][
            -2:
        ]
        parent_id = rng.choice(
            [
                *recent_comment_ids * 20,
                None,
                None,
                None,
                "gone",
                f"c{rng.randrange(250)}",
            ]
        )
        seconds = rng.randint(-2, 52) * 1800 + rng.choice([0, 0, 0, 0.5])
        fields = {
            "parent_id": parent_id,
            "author": rng.choice(AUTHORS),
            "body": _random_text(rng),
        }
        score = rng.choice([2, -1, None])
        rows.append(live_comment(f"c{index}", post_id, seconds, score=score, **fields))
    cyclic_comments = [
        live_comment(a, "p1", 0, parent_id=b) for a, b in ["xy", "yz", "zx", "wx", "ss"]
    ]
    return rows + cyclic_comments + rng.choices(rows, k=30)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every landing table. The output is deterministic for a given seed."""
    rng = Random(seed)
    skus = ["1000003", *SKUS, *rng.choices(SKUS + EDGE_CASE_SKUS[:5], k=25)]
    datasets = ["reviews"] * 6 + ["products"] * 4
    threads = [
        _random_thread(rng, f"p{n}", hour)
        for n in range(3, 44)
        for hour in range(rng.randint(1, 2))
    ]
    category_ids = {
        "Lamps": "lamps",
        "Lights": "lamps",
        "Home": "home",
        "Seven": "7",
        "Empty": "none",
    }
    tables = {
        "reviews_raw": _random_reviews(rng),
        "products_raw": [_random_product(rng, sku) for sku in skus],
        "csv_files": [
            {
                "file_id": file_id,
                "dataset": dataset,
                "content": _random_csv_content(rng, dataset),
            }
            for file_id, dataset in enumerate(datasets)
        ],
        "product_responses": _random_responses(
            rng, "products", [f"search{n}" for n in range(8)] + ["3"]
        ),
        "review_responses": _random_responses(
            rng, "reviews", ["1000003", "0", "", "99", *SKUS[:12]]
        ),
        "categories": [
            {"category": name, "category_id": key} for name, key in category_ids.items()
        ],
        "communities": [
            {"subreddit": name} for name in ("Lamps", "Sofas", "Émail", "Silent")
        ],
        "posts_landed": [
            row for index in range(40) for row in _random_snapshots(rng, f"p{index}")
        ],
        "threads": threads + rng.choices(threads, k=5),
        "comment_feed": _random_feed(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
