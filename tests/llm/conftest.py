import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Write the queries' input tables with edge-case rows and return their directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    rows = EDGE_CASE_ROWS + [
        (
            n,
            f"{generate_text(n, 40)}.\n{generate_text(n % 3, 30)}.\n" * (1 + n % 2),
            "en",
            f"s{n % 3}",
            0,
        )
        for n in range(30)
    ]
    urls = [
        None,
        "",
        "no scheme/de/",
        "://",
        "HTTP://WWW.Example.ORG/es/x?y#z",
        "http://org",
        "http://a.com:80/de/",
    ]
    urls += [
        "http://xcom/de/",
        "https://a.example.org/en/12",
        "http://a.com/fr/#/de/",
        "http://É.com/de/\n",
        "x://a.com?/de/",
    ]
    tables = {
        "documents": dict(
            zip(("doc_id", "text", "lang", "source", "n_chars"), map(list, zip(*rows)))
        ),
        "benchmark": {
            "item_id": [0, 1, 2, 2],
            "text": [generate_text(1, 40), None, "É-é 日本語", ""],
        },
        "labels": {
            "doc_id": [1, 1, 2, None, 9001, *range(3, 30)],
            "toxic": [0, 1, None, 1, *[0] * 28],
        },
        "pages": {
            "page_id": [*range(len(urls)), 4],
            "url": [*urls, urls[4]],
            "html": [None, *["<p>"] * len(urls)],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(params=["data_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
