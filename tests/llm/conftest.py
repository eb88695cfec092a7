import uuid

import pandas as pd
import pytest

#: Texts without words, without letters, very long or repeated; invented for the tests.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "\n\n\n",
    "12 34 !!",
    "a",
    "héllo wörld \U0001f600 ",
    "nul \x00 unit \x1f no-break space line break",
    "word " * 30_000,
    "x" * 60_000,
    "\n".join(f"line {i % 7} of seven with some words" for i in range(4_000)),
]


@pytest.fixture(scope="session")
def folder_of(spark, tmp_path_factory):
    """Write documents, given as texts or as whole rows, as a table folder."""

    def write(rows, **more):
        rows = [r if isinstance(r, dict) else {"doc_id": i, "text": r, "lang": "en", "source": f"site{i % 5}"} for i, r in enumerate(rows)]
        frame = pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source", *more]).assign(**more)
        frame["n_chars"] = [len(t) if isinstance(t, str) else 0 for t in frame["text"]]
        folder = tmp_path_factory.mktemp(uuid.uuid4().hex)
        schema = "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", `{c}` string" for c in more)
        values = [
            tuple(None if v is None or v is pd.NA or v != v else v for v in r)
            for r in frame.astype({"doc_id": "Int64"})[["doc_id", "text", "lang", "source", "n_chars", *more]].astype(object).itertuples(index=False)
        ]
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/documents.parquet")
        return str(folder)

    return write


@pytest.fixture(scope="session")
def odd_rows():
    rows = [{"doc_id": i, "text": t, "lang": "en" if i % 3 else None, "source": f"site{i % 4}" if i % 5 else None} for i, t in enumerate(ODD_TEXTS)]
    return rows + [rows[6], rows[6], {"doc_id": None, "text": "a row without an id", "lang": None, "source": None}, dict.fromkeys(rows[0]), dict.fromkeys(rows[0])]


@pytest.fixture(scope="session")
def odd_folder(folder_of, odd_rows):
    return folder_of(odd_rows)


@pytest.fixture(scope="session")
def empty_folder(folder_of):
    return folder_of([])


@pytest.fixture(scope="session")
def tiny_docs(spark, tiny):
    return [r.asDict() for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
