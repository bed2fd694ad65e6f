"""Articles of made-up pages: what HTML allows to leave out, menus without names, and broken markup."""

from __future__ import annotations

import random
import time

import pytest

from tessera.llm.main_text import between_surge_and_dive, page_lines

TEXT = "A paragraph of running text that is much longer than a menu. " * 3


def article(html: str) -> str:
    return "\n".join(between_surge_and_dive(page_lines(html)))


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><body><p>Text</p></body></html>", "Text"),
    ("<article><p>One</p><svg/><p>Two</p></article>", "One\nTwo"),
    ("<article><p>One</p><svg><text>x</text></svg><p>Two</p></article>", "One\nTwo"),
    ("<article><p>One</p><button><p>Two</p></article>", "One\nTwo"),
    ("<body><nav><p>One</p><p>Two</p></body>", "One\nTwo"),
    ("<body><div><nav>Home</div><p>One</p></body>", "One"),
    ("<article><p class=ad>Buy<p>Text<ul><li class=share>Tell<li>Item</ul></article>", "Text\nItem"),
    ("<p>1 < 2</p><p>last <b", "1 < 2\nlast"),
    ("<p>One</p><script>x('<p>no</p>')", "One"),
])
def test_left_out_tags_lose_no_text(html, text):
    assert article(html) == text


@pytest.mark.parametrize("menu", [
    '<div><a href="/">Home</a></div><div><a href="/a">About</a></div>',
    '<ul><li><a href="/">Home</a><li><a href="/a">About</a></ul>',
    '<div><a href="/">Home</a> <a href="/a">About</a></div>',
])
def test_menus_and_footers_without_a_name_go(menu):
    body = f'<div><p>{TEXT}</p><p>See <a href="x">this</a>.</p><p>End.</p></div>'
    want = f"{TEXT.strip()}\nSee this.\nEnd."
    assert article(f"<body>{menu}{body}</body>") == want
    assert article(f'<body>{menu}{body}{menu}<div><a href="/i">Imprint</a></div><div>(c) 2024</div></body>') == want


def test_the_stretch_with_most_running_text_stays():
    """Against a version that tries every stretch."""
    draw = random.Random(2)
    for _ in range(500):
        sizes = [draw.choice([0, 0, 1, 2, 9]) for _ in range(draw.randint(0, 14))]
        lines = [(f"{i}", n) if n else ("", 0) for i, n in enumerate(sizes)]
        padded = [0] * 3 + sizes + [0] * 3
        stretches = [
            (sum(sizes[a:b]), -a, [str(i) for i in range(a, b) if sizes[i]])
            for a in range(len(sizes)) for b in range(a + 1, len(sizes) + 1)
            if sizes[a] and sizes[b - 1] and not any(padded[b + 3 : b + 6]) and not any(padded[a : a + 3])
            and all(any(sizes[i : i + 3]) for i in range(a, b))
        ]
        assert between_surge_and_dive(lines) == (max(stretches)[2] if stretches else [])


@pytest.mark.parametrize("piece, last", [("<a '", ">"), ("<button>", ""), ("<div>", ""), ("<nav>", "</div>"), ("<p><a \"'>x", ""), ("<select>x</p>", "")])
def test_broken_markup_takes_time_in_proportion(piece, last):
    start = time.monotonic()
    article(piece * (1_000_000 // len(piece)) + last)
    assert time.monotonic() - start < 20
