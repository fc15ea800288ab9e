"""Command-line entry point for the corpus operators."""

from chatlake import cli, llm
from chatlake.llm.commands import COMMANDS

if __name__ == "__main__":
    cli.main(parser=cli.build_parser(llm, COMMANDS, plans={}))
