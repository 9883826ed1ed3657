"""CLI entry point for the corpus jobs. Run ``python -m holdfast.llm --help`` to list them."""

from holdfast.cli import main
from holdfast.llm import jobs

main(modules=[jobs])
