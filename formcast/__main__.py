from formcast.cli import main

main()
