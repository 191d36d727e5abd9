"""Test product card extraction against hand-written cases and a tree-based reference parser.

All markup is synthetic, and much of it is deliberately malformed.
"""

from html import unescape
from random import Random

import pytest

from shelftalk.operators.card_markup import CardMarkup, find_containers
from shelftalk.operators.cards import CARD_FIELDS
from shelftalk.plans.cards import jobs, steps
from tests.builders import at, read_csv_records, create_data_dir, product
from tests.comparison import assert_rows_equal

CONTAINER_TAG = '<div class="ProductCard">'
TITLE_TAG = '<div class="ProductCard-title">'
SPAN_PRICE_TAG = '<span data-testid="ProductPrice">'
DIV_PRICE_TAG = '<div class="ProductCard-price">'


def make_card_html(title, price):
    return (
        f"{CONTAINER_TAG}{TITLE_TAG}{title}</div>{SPAN_PRICE_TAG}{price}</span></div>"
    )


def make_page_rows(*pages, url="shop.example/aisle"):
    return [
        {
            "page_id": page_id,
            "url": url,
            "html": html,
            "fetched_at": at(days=page_id // 2),
        }
        for page_id, html in enumerate(pages)
    ]


@pytest.mark.parametrize(
    ("inside", "title"),
    [
        ("Blue <b> Sofa</b>", "BlueSofa"),
        ("&nbsp;55&quot; &amp; caf&eacute;&emsp;", '55" & café'),
        ("a < b", "a < b"),
        ("a <!-- b </div> --> c", "ac"),
        ("a<script>'</div>'</script><style>b{}</style>c", "ac"),
        ("a<br>b</i></br>c", "abc"),
        ("a<![odd]>b", "ab"),
        ("<p>a<li>b</div>after", "ab"),
        ("", ""),
    ],
)
def test_extracts_title_text(inside, title):
    assert (
        find_containers(
            f"{CONTAINER_TAG}{TITLE_TAG}{inside}</div></div>", CardMarkup()
        )[0]["title"]
        == title
    )


@pytest.mark.parametrize(
    ("end", "text"), [("", ""), (" &amp", " &"), ("<sp", ""), ("<!-- b>", "")]
)
def test_parses_truncated_page(end, text):
    assert find_containers(f"{CONTAINER_TAG}{TITLE_TAG}a{end}", CardMarkup()) == [
        {"title": f"a{text}"},
        {},
    ]


def test_tag_names_ignore_case_but_classes_do_not():
    html = "<DIV CLASS='x ProductCard' title='a > b'></DIV><div class=productcard><div class><p>"
    assert find_containers(
        f"{html}<!-- {CONTAINER_TAG} --><script>{CONTAINER_TAG}</script>", CardMarkup()
    ) == [{}]


def test_falls_back_to_next_container_class_only_when_nothing_matches():
    markup = CardMarkup(container_classes=("new", "old"))
    assert len(find_containers("<div class=old></div>" * 2, markup)) == 2
    assert (
        len(find_containers("<div class=old></div>" * 2 + "<div class=new>", markup))
        == 1
    )


def parse_cards_from_tree(tokens):
    """Build the page's element tree and return (title, span price, div price) per container."""
    root = ("", [])
    stack = [root]
    for token in tokens:
        open_tags = [start_tag[1:-1].split(" ")[0] for start_tag, _ in stack]
        if token.startswith("</") and token[2:-1] in open_tags:
            del stack[len(open_tags) - 1 - open_tags[::-1].index(token[2:-1]) :]
        elif not token.startswith("</"):
            stack[-1][1].append((token, []))
            if token.startswith("<"):
                stack.append(stack[-1][1][-1])

    def get_descendants(node):
        return [
            descendant
            for child in node[1]
            for descendant in (child, *get_descendants(child))
        ]

    def extract_text(container, start_tag):
        for element in get_descendants(container):
            if element[0] == start_tag:
                return "".join(
                    unescape(t).strip()
                    for t, _ in get_descendants(element)
                    if t[0] != "<"
                )
        return None

    containers = [node for node in get_descendants(root) if "ProductCard" in node[0]]
    return [
        tuple(
            extract_text(container, tag)
            for tag in (TITLE_TAG, SPAN_PRICE_TAG, DIV_PRICE_TAG)
        )
        for container in containers
    ]


def test_extraction_matches_reference_parser_on_random_malformed_html(spark, tmp_path):
    rng = Random(4)
    tags = [
        CONTAINER_TAG,
        TITLE_TAG,
        SPAN_PRICE_TAG,
        DIV_PRICE_TAG,
        "<div>",
        "<p>",
        "</p>",
        "</span>",
        *["</div>"] * 4,
    ]
    texts = [" $5 ", "\n", "a&amp;b&nbsp;"]
    pages = [
        [
            rng.choice(token_pool)
            for _ in range(rng.randint(0, 30))
            for token_pool in (tags, texts)
        ]
        for _ in range(150)
    ]
    data_dir = create_data_dir(
        tmp_path, html_pages=make_page_rows(*map("".join, pages), None)
    )

    containers = [
        (
            page_id,
            position,
            title,
            span_price,
            div_price,
            div_price if span_price is None else span_price,
        )
        for page_id, tokens in enumerate(pages)
        for position, (title, span_price, div_price) in enumerate(
            parse_cards_from_tree(tokens), start=1
        )
    ]
    cards = [(*row[:3], row[5]) for row in containers if None not in (row[2], row[5])]
    complete_card_keys = {card[:2] for card in cards}
    field_rows = [
        (*row[:2], *field) for row in containers for field in zip(CARD_FIELDS, row[2:])
    ]
    assert_rows_equal(
        jobs.html_containers(spark, data_dir),
        [(*row[:5], row[:2] in complete_card_keys) for row in containers],
    )
    assert_rows_equal(jobs.extract_cards(spark, data_dir), cards)
    assert_rows_equal(steps.filter_complete_cards(spark, data_dir), cards)
    assert_rows_equal(
        steps.html_card_title(spark, data_dir), [row[:3] for row in containers]
    )
    assert_rows_equal(
        steps.html_card_price(spark, data_dir),
        [(*row[:2], row[5]) for row in containers],
    )
    assert_rows_equal(
        steps.html_text(spark, data_dir),
        [row for row in field_rows if row[3] is not None],
    )


def test_card_yield_distinguishes_blocked_pages_from_changed_markup(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        html_pages=make_page_rows(
            make_card_html("", ""), CONTAINER_TAG, "é" * 2500, "", None
        ),
    )
    assert_rows_equal(
        jobs.card_yield(spark, data_dir).drop("url"),
        [
            (0, 2, 1, "ok", None),
            (1, 1, 0, "no_cards", None),
            (2, 0, 0, "no_containers", "é" * 2000),
            (3, 0, 0, "no_containers", ""),
            (4, 0, 0, "no_containers", None),
        ],
    )


def test_cards_from_files_are_saved_and_not_overwritten_by_empty_run(
    spark, tmp_path, out
):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages/one.html").write_bytes(
        make_card_html("Sofa,\nblue", "$5").encode() + b"\xff"
    )
    (tmp_path / "pages/blocked.html").write_text("<p>No entry")
    jobs.extract_cards_from_files(spark, str(tmp_path / "pages"), str(out))
    (blocked_page,) = read_csv_records(out / "reports/pages_without_containers.csv")
    assert blocked_page["url"].endswith("blocked.html")

    assert jobs.extract_cards(spark, create_data_dir(tmp_path), str(out)).count() == 0
    assert [record["title"] for record in read_csv_records(out / "cards.csv")] == [
        "Sofa,\nblue"
    ]


def test_tracks_price_history_per_url_and_title(spark, tmp_path):
    first_page = (
        make_card_html("A", "ask us")
        + make_card_html("A", "$1,000")
        + make_card_html("A", "$1")
        + make_card_html("", "$2")
    )
    later_pages = [
        make_card_html("A", "$5"),
        make_card_html("B", "$5"),
        make_card_html("A", "$5.00"),
        make_card_html("A", "$6 to $9"),
    ]
    other_url_row = make_page_rows(make_card_html("A", "$7"), url="other")[0] | {
        "page_id": 9
    }
    data_dir = create_data_dir(
        tmp_path, html_pages=[*make_page_rows(first_page, *later_pages), other_url_row]
    )
    assert_rows_equal(
        jobs.card_price_history(spark, data_dir).drop("url", "fetched_at"),
        [
            (0, "A", 1000.0, None, "first"),
            (1, "A", 5.0, 1000.0, "down"),
            (2, "B", 5.0, None, "first"),
            (3, "A", 5.0, 5.0, "same"),
            (4, "A", 6.0, 5.0, "up"),
            (9, "A", 7.0, None, "first"),
        ],
    )


def test_matches_titles_to_product_names_on_normalized_tokens(spark, tmp_path):
    latest_page = "".join(
        make_card_html(title, "$5")
        for title in ("CAFÉ – lamp", "cafe lamp", "!!", "Free")
    )
    products = [
        product("9", name="Café Lamp"),
        product("10", name=" café, LAMP", regular_price=20.0),
        product("3", name="??"),
        product("4", name="free", regular_price=0.0),
    ]
    pages = make_page_rows(make_card_html("CAFÉ – lamp", "$99"), latest_page)
    data_dir = create_data_dir(tmp_path, html_pages=pages, products_raw=products)
    assert_rows_equal(
        jobs.card_catalog_match(spark, data_dir),
        [
            ("CAFÉ – lamp", 5.0, 2, "10", 20.0, 0.25),
            ("cafe lamp", 5.0, 0, None, None, None),
            ("!!", 5.0, 0, None, None, None),
            ("Free", 5.0, 1, "4", 0.0, None),
        ],
    )


def test_recovers_cards_by_inferring_title_class_from_known_titles(
    spark, tmp_path, out
):
    renamed_class_html = (
        make_card_html("Lamp", "$1") * 2 + make_card_html("New", "$2")
    ).replace(TITLE_TAG, '<div class="z\tName z">')
    data_dir = create_data_dir(
        tmp_path,
        html_pages=make_page_rows(
            make_card_html("Lamp", "$3") + make_card_html("", "$4"),
            f'<div class="Ad">Lamp</div>{renamed_class_html}',
            '<div class="Ad">La<b>mp</b></div><div class="blank"></div>',
            None,
        ),
    )
    assert_rows_equal(
        jobs.recover_lost_cards(spark, data_dir, str(out)).drop("url"),
        [
            *((1, "Name", 2, 1, "Lamp", "$1"), (1, "Name", 2, 2, "Lamp", "$1")),
            *((1, "Name", 2, 3, "New", "$2"), (2, "Ad", 1, None, None, None)),
            (3, None, 0, None, None, None),
        ],
    )
    assert len(read_csv_records(out / "reports/title_classes.csv")) == 2

    jobs.recover_lost_cards(spark, create_data_dir(tmp_path / "empty"), str(out))
    assert len(read_csv_records(out / "recovered_cards.csv")) == 3
