"""Run a corpus job from the command line: ``python -m ordermill.llm JOB DATA_DIR [options]``."""

import argparse

from ordermill import cli, registry

_OPTION_HELP = {
    "edits": "Parquet table of doc_id, start, end and replacement",
    "max_distance": "greatest number of differing bits that links two fingerprints",
    "order": "length of the longest n-grams",
    "rules": "Parquet table of url, verdict and optionally exact",
    "scale": "keep one shingle in so many",
    "sequence_length": "tokens in a training sequence",
    "threshold": "least cosine that links two vectors",
    "tokenizer": "byte-level BPE file; by default byte_bpe_50k.json in $TOKENIZER_DIR",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermill.llm", description="Prepare text for training."
    )
    return cli.add_job_subcommands(parser, registry.jobs(["llm"]), _OPTION_HELP)


if __name__ == "__main__":
    cli.main(parser=build_parser())
