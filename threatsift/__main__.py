"""Entry point for `python -m threatsift` and spark-submit."""

from threatsift.cli import main

if __name__ == "__main__":
    main()
