"""``python -m newsloom.llm REPORT DATA_DIR`` runs one of the corpus reports."""

from newsloom.cli import main
from newsloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
