from tablecraft.cli import main

main()
