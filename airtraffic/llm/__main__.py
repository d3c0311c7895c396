from airtraffic.llm.cli import main

main()
