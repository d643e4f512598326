"""Run a corpus operator on an input directory and write the result as Parquet."""

from __future__ import annotations

import argparse

from haulbook.llm import queries
from haulbook.session import build_session

QUERIES = {
    "token-counts": queries.token_length_histogram,
    "near-duplicates": queries.near_duplicate_components,
    "contamination": queries.benchmark_contamination,
    "personal-data": queries.personal_data_spans,
    "toxicity": queries.toxicity_scores,
    "fingerprints": queries.document_fingerprints,
    "packing": queries.packed_pieces,
    "languages": queries.document_languages,
    "line-dedup": queries.deduplicated_lines,
    "token-files": queries.token_file_contents,
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m haulbook.llm", description=__doc__)
    parser.add_argument("operator", choices=QUERIES)
    parser.add_argument(
        "input", help="folder with documents, and any labels and benchmark"
    )
    parser.add_argument("result", help="a new folder for the result")
    options = parser.parse_args()
    QUERIES[options.operator](build_session(), options.input).write.parquet(
        options.result
    )
