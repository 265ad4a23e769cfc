from barhouse.cli import main

main()
