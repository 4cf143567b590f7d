from modelvane.cli import main
from modelvane.llm import jobs
from modelvane.plans import get_module_jobs

DESCRIPTION = "Prepare a text corpus for the training of language models."

raise SystemExit(
    main(
        jobs=get_module_jobs(jobs),
        program="python -m modelvane.llm",
        purpose=DESCRIPTION,
    )
)
