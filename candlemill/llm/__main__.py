"""Jobs that apply one corpus operator to a Parquet table: ``python -m candlemill.llm JOB SOURCE TARGET``."""

from candlemill.llm.jobs import main

if __name__ == "__main__":
    main()
