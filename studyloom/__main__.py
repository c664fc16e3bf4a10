"""Entry point for ``python -m studyloom`` and ``spark-submit studyloom/__main__.py``."""

from studyloom.cli import main

if __name__ == "__main__":
    main()
