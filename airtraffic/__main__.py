from airtraffic.cli import main

main()
