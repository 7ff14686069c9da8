"""Entry point for ``python -m nextcover``; see :mod:`nextcover.cli`."""

from nextcover.cli import main

main()
