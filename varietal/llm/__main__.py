"""Run a text query on a directory of Parquet tables and write the result."""

import argparse

from varietal.llm import queries
from varietal.session import build_session

QUERIES = {
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "quality-rules": queries.rule_verdicts,
    "near-duplicates": queries.jaccard_components,
    "contamination": queries.benchmark_contamination,
    "tokens": queries.document_tokens,
    "mix": queries.source_mix,
    "page-texts": queries.page_texts,
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m varietal.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--input", required=True, help="the folder of tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args()
    QUERIES[options.name](build_session(), options.input).write.parquet(options.output)
