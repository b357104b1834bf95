from manchete.cli import main
from manchete.llm import jobs

main(modules=[jobs])
