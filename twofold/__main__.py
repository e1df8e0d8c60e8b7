"""Run the CLI with ``python -m twofold`` or ``spark-submit``."""

from twofold.cli import main

if __name__ == "__main__":
    main()
