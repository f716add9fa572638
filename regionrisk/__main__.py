"""Entry point for ``python -m regionrisk``."""

from regionrisk.cli import main

if __name__ == "__main__":
    main()
