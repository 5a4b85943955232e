"""The script for ``spark-submit``: runs a job of the command line."""

from tallyspark.cli import main

if __name__ == "__main__":
    main()
