"""Run the CLI with ``python -m reelkin``, or pass this file to spark-submit."""

from reelkin.cli import main

if __name__ == "__main__":
    main()
