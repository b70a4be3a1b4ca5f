"""CLI entry point: run ``python -m rulescope``, or pass this file to ``spark-submit``."""

from rulescope.cli import main

if __name__ == "__main__":
    main()
