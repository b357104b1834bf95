from manchete.cli import main

main()
