from dialrank.cli import main

main()
