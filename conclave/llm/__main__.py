from conclave.llm.cli import main

main()
