"""Entry point for ``python -m shelftalk`` and ``spark-submit``."""

from shelftalk.cli import main

if __name__ == "__main__":
    main()
