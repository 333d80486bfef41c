"""Labelled pages for training word and tag weights. The main content of each page is ``html[start:end]``."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playframe.operators.columns import with_columns

# HTML templates for synthetic pages. {n} is a placeholder for up to n words.
_LINK_LIST_TEMPLATES = [
    "<div><ul>" + '<li><a href="/">{2}</a></li>' * 6 + "</ul></div>",
    "<div>" + '<a href="/">{2}</a> | ' * 5 + "</div>",
    "<div><h3>{3}</h3><ul>" + '<li><a href="/">{9}</a></li>' * 4 + "</ul></div>",
]
_BOILERPLATE_TEMPLATES = [
    *_LINK_LIST_TEMPLATES,
    '<div><a href="/"><img src="logo.png"></a><span>{5}</span></div>',
    '<div>{24} <a href="/">{2}</a><button>{1}</button></div>',
    '<div><div><a href="/">{2}</a> <span>{3}</span></div><div>{30}</div></div>',
    '<table><tr><td><a href="/">{2}</a></td><td><a href="/">{2}</a></td><td>{4}</td></tr></table>',
    "<hr><div><small>{12}</small></div>",
    "<section><div>{10}</div></section>",
    "<nav>{6}</nav>",
    "<footer>{12}</footer>",
]
_TITLE_TEMPLATES = ["<h1>{12}</h1>", "<h1>{12}</h1>", "<h2>{12}</h2>"]
_CONTENT_TEMPLATES = [
    *["<p>{90}</p>"] * 6,
    "<p>{4}</p>",
    '<p>{30} <a href="/">{3}</a> {30} <b>{3}</b> {10} <em>{2}</em></p>',
    "<p>{25}<br>{25}</p>",
    "<h2>{7}</h2><p>{60}</p>",
    "<ul><li>{14}</li><li>{14}</li><li>{14}</li></ul>",
    "<blockquote>{40}</blockquote>",
    "{70}<br><br>{70}",
    "<div>{90}</div><div>{90}</div>",
    "<table><tr><td>{12}</td><td>{12}</td></tr></table>",
    "<p>{40}</p><aside>{9}</aside><p>{40}</p>",
]


def generate_example_pages(
    spark: SparkSession, n_pages: int = 150, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with common layouts. Only word counts matter, so one placeholder word is used."""
    rng = random.Random(seed)

    def render(templates: list[str]) -> str:
        return re.sub(
            r"\{(\d+)\}",
            lambda match: " ".join(["word"] * rng.randint(1, int(match[1]))),
            "".join(templates),
        )

    pages = []
    for _ in range(n_pages):
        container_tag = rng.choice(["article", "div"])
        header = render(
            [
                "<html><body>",
                *rng.choices(_BOILERPLATE_TEMPLATES, k=4),
                f"<{container_tag}>",
            ]
        )
        content = render(
            [
                rng.choice(_TITLE_TEMPLATES),
                *rng.choices(_CONTENT_TEMPLATES, k=rng.randint(1, 14)),
            ]
        )
        footer = render(
            [
                rng.choice(["", "", *_LINK_LIST_TEMPLATES]),
                f"</{container_tag}>",
                *rng.choices(_BOILERPLATE_TEMPLATES, k=5),
                "</body></html>",
            ]
        )
        pages.append(
            {
                "html": header + content + footer,
                "start": len(header),
                "end": len(header + content),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(pages))


def select_weakly_labelled_pages(pages: DataFrame) -> DataFrame:
    """Select pages with exactly one ``article`` element and use its span as a weak label for the main content."""
    single_article_pages = pages.select("html").filter(
        "regexp_count(html, '<article[ >]') = 1"
    )
    labelled = with_columns(
        single_article_pages,
        start="instr(html, '<article')",
        end="instr(html, '</article>') - 1",
    )
    return labelled.filter("start < end")
