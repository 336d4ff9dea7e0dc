"""Entry point for ``python -m tillscope``."""

from tillscope.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
