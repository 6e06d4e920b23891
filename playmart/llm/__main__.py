from playmart.llm.cli import main

main()
