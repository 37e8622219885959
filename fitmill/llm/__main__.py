"""Run a corpus job: `python -m fitmill.llm <job> --input <folder> --output <folder>`."""

from fitmill.cli import main
from fitmill.llm import jobs

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__}, program="fitmill.llm"
    )
